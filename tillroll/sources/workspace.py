"""Scratch space on the cluster's shared storage, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import is_local
from tillroll.sources.folder import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder and a cluster gets an error,
    because its executors could not see one.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        str(out_dir) if out_dir else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the scratch data that this thread materialised inside the block."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch.reset, _scratch.set(cleanup))
        yield


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory, deleted when the application or ``scratch_space`` exits."""
    shared_dir = Folder(spark, shared_folder(spark))
    name = f"scratch-{uuid.uuid4().hex}"
    shared_dir.make_temporary(name)
    if cleanup := _scratch.get():
        cleanup.callback(shared_dir.remove, name)
    return f"{shared_dir.uri}/{name}"


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch files, deleted by application exit, and read it back.

    This truncates the lineage and survives executor loss. It also gives the planner accurate size
    statistics, so the result is broadcast only when it is small. ``scratch_dir`` may be a
    directory previously created by ``scratch_folder``.
    """
    scratch_dir = scratch_dir or scratch_folder(df.sparkSession)
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``build_df`` and free the disk space used by its intermediate data.

    Shuffle files are deleted as each query finishes, rather than at the next garbage collection.
    """
    result_dir = scratch_folder(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        with scratch_space():
            return materialize(build_df(), result_dir)
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
