"""File utilities for any filesystem available to the session (HDFS, S3A, local)."""

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def resolve_task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder's ``absolute_uri`` to a PyArrow filesystem and path for use on executors."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class Folder:
    """A directory at any URI that Spark supports. All names are relative to it."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.uri).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    @property
    def absolute_uri(self) -> str:
        """The fully qualified URI, which resolves identically in every process."""
        return self._fs.makeQualified(self._hadoop_path(self.uri)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._path(name))

    def names_in(self, name: str) -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those Spark treats as hidden."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )
        return sorted(entry for entry in names if not entry.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name matching a glob pattern, without fetching the other names."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._path(name))

    def make_temporary(self, name: str) -> None:
        """Create a new subdirectory that is deleted when the application exits."""
        if self.has(name):
            raise FileExistsError(f"{self.uri}/{name}")
        self.make(name)
        self._fs.deleteOnExit(self._path(name))

    def remove(self, name: str) -> None:
        """Recursively delete a path. Use only on paths the caller created in this run."""
        self._fs.delete(self._path(name), True)

    def rename(self, source: str, target: str, into: "Folder | None" = None) -> None:
        """Rename a path, optionally moving it ``into`` another folder. Fails if the target exists."""
        into = into or self
        if into.has(target):
            raise FileExistsError(f"{into.uri}/{target}")
        if not self._fs.rename(self._path(source), into._path(target)):
            raise OSError(f"cannot rename {self.uri}/{source} to {into.uri}/{target}")

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
