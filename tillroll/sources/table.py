"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot overwrite a
directory that it is reading. Instead, each write goes to a new directory under ``data/``. It becomes
visible once a commit file under ``_commits/`` records the table's data paths and the writer's
progress, such as the last batch applied. A job that fails midway therefore leaves the previous
version intact, and a restart can resume from the recorded progress.

Files are immutable. Files written by the current run are deleted once no retained version references
them. Files left by other runs are never deleted, only listed in ``obsolete_paths``.

Concurrent writers are not supported.
"""

import json
import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.arguments import check_between
from tillroll.concurrency import run_concurrently
from tillroll.sources.folder import Folder
from tillroll.sources.schemas import empty_dataframe

_WRITE_PREFIX = "write="

_log = logging.getLogger(__name__)
# Files and directories created by this run, keyed by table path. Only these are ever deleted.
_session_writes: dict[str, set[str]] = defaultdict(set)


@dataclass(frozen=True)
class TableSubset:
    """The ``rows`` in selected parts of a table, with the unselected parts in ``other_parts``."""

    rows: DataFrame
    other_parts: frozenset[str]


def _partition_value(part: str) -> str:
    return part.split("/")[1].partition("=")[2]


def _part_name(file_uri: str) -> str:
    return _WRITE_PREFIX + file_uri.rpartition(f"/{_WRITE_PREFIX}")[2]


def _commit_name(version: int) -> str:
    return f"_commits/{version:010d}.json"


class Table:
    """A handle to the latest version of the table at ``path``.

    ``partition_by`` is the partition column, which must contain non-null numbers, dates or simple
    strings. An existing table uses its stored partition column. Each commit retains the last
    ``keep_versions`` versions, so by default an in-progress read survives one subsequent commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_versions: int = 2,
    ):
        check_between(1, keep_versions=keep_versions)
        self.spark = spark
        self._folder = Folder(spark, path)
        self._keep_versions = keep_versions
        self._commit: dict[str, Any] = (
            self._read_commit(latest_version)
            if (latest_version := self._latest_version())
            else {
                "version": 0,
                "partition_by": partition_by,
                "parts": [],
                "progress": {},
            }
        )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.uri

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit["version"] > 0

    @property
    def parts(self) -> frozenset[str]:
        """The directories and individual files under ``data/`` that make up the current version."""
        return frozenset(self._commit["parts"])

    @property
    def paths(self) -> list[str]:
        """The full paths of ``parts``, for external Parquet readers."""
        return self._paths(self.parts)

    @property
    def obsolete_paths(self) -> list[str]:
        """Paths of superseded and uncommitted writes, safe to delete while no job uses the table."""
        active_dirs = {part.split("/")[0] for part in self.parts}
        return self._paths(set(self._folder.names_in("data")) - active_dirs)

    @property
    def progress(self) -> dict[str, Any]:
        """Progress metadata committed by writers since the table was last replaced."""
        return dict(self._commit["progress"])

    @property
    def partition_by(self) -> str | None:
        """The partition column, if any."""
        return self._commit["partition_by"]

    @property
    def partition_values(self) -> set[str]:
        """The values of all non-empty partitions, as strings."""
        return {_partition_value(part) for part in self.parts}

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(self.parts)

    def partitions(self, values: Iterable[Any]) -> TableSubset:
        """Select the partitions with the given values, without scanning any data."""
        requested_values = {str(value) for value in values}
        selected_parts = {
            part for part in self.parts if _partition_value(part) in requested_values
        }
        return TableSubset(self._scan(selected_parts), self.parts - selected_parts)

    def locate(self, *columns: str) -> DataFrame:
        """Read the given columns along with each row's source ``file_path``."""
        file_path = F.col("_metadata.file_path") if self.parts else F.lit("")
        return self.read().select(*columns, file_path.alias("file_path"))

    def files(self, file_paths_df: DataFrame) -> TableSubset:
        """Select the entire files that contain the given rows returned by ``locate``."""
        files = {
            _part_name(uri)
            for (uri,) in file_paths_df.select("file_path").distinct().collect()
        }
        parent_dirs = self.parts & {posixpath.dirname(file) for file in files}
        dir_files = {_part_name(uri) for uri in self._scan(parent_dirs).inputFiles()}
        return TableSubset(
            self._scan(files), ((self.parts - parent_dirs) | dir_files) - files
        )

    def create(self, schema: StructType | str) -> "Table":
        """Create an empty table if it does not already exist."""
        if self.exists:
            return self
        parsed_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        return self._publish((), parsed_schema, {})

    def replace(self, df: DataFrame, **progress: Any) -> "Table":
        """Overwrite the table with ``df``."""
        return self._publish(self._write(df, self.partition_by), df.schema, progress)

    def replace_files(
        self, write_fn: Callable[[str], None], **progress: Any
    ) -> "Table":
        """Overwrite the table with a directory written by ``write_fn`` in any layout; see ``paths``."""
        part = self._new_part()
        write_fn(f"{self.path}/data/{part}")
        return self._publish([part], StructType(), progress)

    def append(self, df: DataFrame, **progress: Any) -> "Table":
        """Append ``df`` to the table."""
        return self._extend(self.parts, df, progress)

    def rewrite(self, subset: TableSubset, df: DataFrame, **progress: Any) -> "Table":
        """Replace ``subset`` with ``df``, leaving all other files unchanged."""
        return self._extend(subset.other_parts, df, progress)

    def rewrite_partitions(
        self, values: Sequence, df: DataFrame, **progress: Any
    ) -> "Table":
        """Overwrite a few partitions with the matching rows of ``df``, using one write for each.

        Separate writes avoid the per-task sort by partition, which spills on large inputs. ``df``
        is evaluated once per partition, so it should be backed by stored tables.
        """
        schema = self._schema_for(df)
        part = self._new_part()

        def write_partition(value: Any) -> set[str]:
            folder = f"{part}/{self.partition_by}={value}"
            _session_writes[self.path].add(f"data/{folder}")
            (path,) = self._paths([folder])
            partition_df = df.where(F.col(self.partition_by) == value).drop(
                self.partition_by
            )
            partition_df.write.parquet(path)
            return (
                set()
                if self.spark.read.schema(partition_df.schema).parquet(path).isEmpty()
                else {folder}
            )

        new_parts = run_concurrently(
            self.spark, *(partial(write_partition, value) for value in values)
        )
        parts = self.partitions(values).other_parts.union(*new_parts)
        return self._publish(parts, schema, self.progress | progress)

    def compact(self) -> "Table":
        """Compact the small files produced by streaming writes into fewer, larger files."""
        partition_columns = [self.partition_by] if self.partition_by else []
        return self.replace(
            self.read().hint("rebalance", *partition_columns), **self.progress
        )

    def replace_and_quarantine(
        self,
        df: DataFrame,
        columns: Sequence[str],
        quarantine: "Table",
        quarantine_columns: Sequence[str],
    ) -> "Table":
        """Overwrite ``quarantine`` with rows that have a ``reason``, and this table with the rest.

        Both are written in a single pass over ``df``. The two tables must be unpartitioned and on
        the same file system.
        """
        flagged_df = df.withColumn("rejected", F.isnotnull("reason"))
        parts_by_flag = {
            _partition_value(part): part for part in self._write(flagged_df, "rejected")
        }
        quarantine_parts = []
        if "true" in parts_by_flag:
            quarantine_parts.append(quarantine._new_part())
            quarantine._folder.make("data")
            source = f"data/{parts_by_flag.pop('true')}"
            target = f"data/{quarantine_parts[0]}"
            self._folder.rename(source, target, into=quarantine._folder)
        quarantine._publish(
            quarantine_parts, df.select(*quarantine_columns, "reason").schema, {}
        )
        return self._publish(parts_by_flag.values(), df.select(*columns).schema, {})

    @property
    def _schema(self) -> StructType:
        if not self.exists:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return StructType.fromJson(self._commit["schema"])

    def _paths(self, parts: Iterable[str]) -> list[str]:
        return [f"{self.path}/data/{part}" for part in sorted(parts)]

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        paths = self._paths(parts)
        if not paths:
            return empty_dataframe(self.spark, self._schema)
        reader = self.spark.read.schema(self._schema)
        if self.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).selectExpr(*self._schema.names)

    def _latest_version(self) -> int:
        return int(
            (self._folder.last_match("_commits/*.json") or "0").removesuffix(".json")
        )

    def _read_commit(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_commit_name(version)))

    def _new_part(self) -> str:
        part = (
            f"{_WRITE_PREFIX}{self._commit['version'] + 1:06d}-{uuid.uuid4().hex[:12]}"
        )
        _session_writes[self.path].add(f"data/{part}")
        return part

    def _write(self, df: DataFrame, partition_by: str | None) -> set[str]:
        part = self._new_part()
        df.write.parquet(f"{self.path}/data/{part}", partitionBy=partition_by)
        if not partition_by:
            return {part}
        parts = {f"{part}/{folder}" for folder in self._folder.names_in(f"data/{part}")}
        _session_writes[self.path].update(f"data/{name}" for name in parts)
        return parts

    def _schema_for(self, df: DataFrame) -> StructType:
        schema = self._schema if self.exists else df.schema
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{df.schema.simpleString()} does not fit {schema.simpleString()}"
            )
        return schema

    def _extend(
        self, retained_parts: frozenset[str], df: DataFrame, progress: dict[str, Any]
    ) -> "Table":
        schema = self._schema_for(df)
        parts = retained_parts | self._write(df, self.partition_by)
        return self._publish(parts, schema, self.progress | progress)

    def _publish(
        self, parts: Iterable[str], schema: StructType, progress: dict[str, Any]
    ) -> "Table":
        commit = self._commit | {
            "version": self._commit["version"] + 1,
            "schema": schema.jsonValue(),
            "progress": progress,
            "parts": sorted(parts),
        }
        # An unused commit name does not rule out a conflict: another writer's commit may have expired.
        if self._latest_version() != self._commit["version"]:
            raise FileExistsError(f"another writer has changed {self.path}")
        temp_file = f"_commits/.{uuid.uuid4().hex}"
        self._folder.write_text(temp_file, json.dumps(commit))
        self._folder.rename(temp_file, _commit_name(commit["version"]))
        _session_writes[self.path].add(_commit_name(commit["version"]))
        self._commit = commit
        _log.info("committed version %d of %s", commit["version"], self.path)
        self._release()
        return self

    def _release(self) -> None:
        """Delete files written by this run that no retained version references."""
        latest_version = self._commit["version"]
        referenced_paths = set()
        for version in range(latest_version, latest_version - self._keep_versions, -1):
            if not self._folder.has(_commit_name(version)):
                break
            referenced_paths.add(_commit_name(version))
            for part in self._read_commit(version)["parts"]:
                while part:
                    referenced_paths.add(f"data/{part}")
                    part = posixpath.dirname(part)
        for name in _session_writes[self.path] - referenced_paths:
            self._folder.remove(name)
        _session_writes[self.path] &= referenced_paths
