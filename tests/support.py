"""Helpers for building small test datasets and comparing results."""

import io
import math
import random
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillroll import catalog
from tillroll.sizing import BROADCAST_BYTES, TASK_BYTES
from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.table import Table

# Forces the large-data code paths on small tables: salted keys, shuffle joins and many blocks.
LARGE_DATA_CONF = {
    TASK_BYTES: "1k",
    BROADCAST_BYTES: -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 4,
}


def create_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from the given rows without using Python workers."""
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, parsed_schema), parsed_schema)


def write_table(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, SCHEMAS[table]), path)


def write_input_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def write_shuffled_copies(data_dir: str, folder: Path, copies: int = 1) -> str:
    """Copy the order and calendar tables in random row order, with ``copies`` of each header and line."""
    write_input_tables(folder)
    for table, num_copies in (
        ("order_headers", copies),
        ("order_lines", copies),
        ("calendar_days", 1),
    ):
        rows = pa.concat_tables(
            [pq.read_table(f"{data_dir}/{table}.parquet")] * num_copies
        )
        permutation = random.Random(0).sample(range(len(rows)), len(rows))
        pq.write_table(rows.take(permutation), folder / f"{table}.parquet")
    return str(folder)


def make_calendar_row(day: date, date_id: str | None = None) -> tuple:
    """Compute the expected calendar row for a date in plain Python."""
    return (
        date_id or day.isoformat(),
        day.year * 100 + day.month,
        day.year,
        day.month,
        day.day,
        day.isoweekday(),
        day.isocalendar().week,
        (day.month + 2) // 3,
        min((day.day + 9) // 10, 3),
        1 if day.day <= 15 else 2,
    )


def make_calendar_rows(*years: int) -> list[tuple]:
    ordinals = (
        range(date(y, 1, 1).toordinal(), date(y + 1, 1, 1).toordinal()) for y in years
    )
    return [
        make_calendar_row(date.fromordinal(day)) for year in ordinals for day in year
    ]


def line(
    order_id: str | None,
    row: int,
    item_id: str | None,
    amount: float,
    quantity: int = 1,
) -> tuple:
    """Build an order line, deriving the unit price from the amount and quantity."""
    return (
        order_id,
        row,
        item_id,
        quantity,
        amount / quantity if quantity else 0.0,
        float(amount),
    )


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's shared CTEs."""
    return to_tuples(run_duckdb_sql(data_dir, catalog.with_shared_ctes(query)))


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def assert_rows_equal(df: DataFrame, expected_rows: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a floating-point tolerance well below a cent."""
    actual = sorted(to_tuples(df.toArrow()), key=_sort_key)
    expected = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of the job's reference SQL."""
    expected = run_duckdb_sql(data_dir, catalog.get_job_sql(job_name))
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    actual_schema = df.schema.simpleString()
    expected_schema = schema.simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(df, to_tuples(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


class ShuffleMetrics(NamedTuple):
    """Shuffle write metrics for a job: total bytes and record counts per stage."""

    size: int
    rows: list[int]


def measure_shuffles(spark: SparkSession, job: Callable[[], object]) -> ShuffleMetrics:
    """Run a job and return its shuffle write metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job_info in job_infos for stage_id in job_info.stageIds}
    # In a long-running session, Spark immediately evicts skipped stages from the status store.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
    return ShuffleMetrics(
        sum(stage.shuffleWriteBytes() for stage in stages),
        [stage.shuffleWriteRecords() for stage in stages],
    )


def run_checks_concurrently(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Check the ``name`` of each selected test in a class concurrently; serial runs leave most cores idle."""
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(check, name) for name in reversed(names)}


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_commit(*tables: str, after: bool = False) -> Iterator[None]:
    """Simulate one crash per named table, between write and commit or, with ``after``, just after commit."""
    pending_tables = set(tables)
    original_publish = Table._publish

    def publish_or_stop(table: Table, parts, *args) -> Table:
        name = table.path.rpartition("/")[2]
        if not parts or name not in pending_tables:
            return original_publish(table, parts, *args)
        pending_tables.remove(name)
        if after:
            original_publish(table, parts, *args)
        raise Stopped(name)

    with patch.object(Table, "_publish", publish_or_stop):
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
