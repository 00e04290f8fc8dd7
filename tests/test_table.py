"""Tests for atomic commits and versioning of stored tables."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df
from tillroll.sources.table import Table

SCHEMA = "name string, the_year int"


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "a table")


@pytest.fixture
def table(spark, path) -> Table:
    return Table(spark, path, "the_year").replace(
        create_df(spark, [("a", 2023), ("b", 2024)], SCHEMA)
    )


def test_reopened_table_has_latest_rows_and_progress(spark, path, table):
    table.append(create_df(spark, [("c", 2024)], SCHEMA), batch=7)
    reopened = Table(spark, path)
    assert (reopened.progress, reopened.partition_values) == (
        {"batch": 7},
        {"2023", "2024"},
    )
    assert_rows_equal(reopened.read(), [("a", 2023), ("b", 2024), ("c", 2024)])


def test_reader_keeps_snapshot_after_replace(spark, table):
    snapshot_df = table.read()
    table.replace(create_df(spark, [("c", 2025)], SCHEMA))
    assert_rows_equal(snapshot_df, [("a", 2023), ("b", 2024)])
    assert_rows_equal(table.read(), [("c", 2025)])


def test_failed_write_leaves_table_unchanged(spark, path, table):
    failing_col = F.when(F.col("name") == "b", F.raise_error("stopped")).otherwise(
        "changed"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(table.read().withColumn("name", failing_col))
    assert_rows_equal(Table(spark, path).read(), [("a", 2023), ("b", 2024)])


def test_concurrent_write_is_rejected(spark, path, table):
    stale_writer = Table(spark, path)
    table.append(create_df(spark, [("c", 2024)], SCHEMA))
    with pytest.raises(FileExistsError):
        stale_writer.append(create_df(spark, [("d", 2024)], SCHEMA))


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="does not fit"):
        table.append(create_df(spark, [("c", 2024)], "name string, the_year bigint"))


def test_rewrite_replaces_only_files_with_matching_rows(spark, table):
    table.append(create_df(spark, [("c", 2024)], SCHEMA))
    files_before = set(table.read().inputFiles())
    matched_files = table.files(table.locate("name").where("name = 'b'"))
    table.rewrite(matched_files, matched_files.rows.withColumn("name", F.upper("name")))
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert_rows_equal(table.read(), [("a", 2023), ("B", 2024), ("c", 2024)])


def test_compaction_preserves_rows_progress_and_previous_version(spark, table):
    table.append(create_df(spark, [("c", 2024)], SCHEMA), batch=1)
    assert table.obsolete_paths == []
    table.compact()
    assert (len(table.read().inputFiles()), table.progress) == (2, {"batch": 1})
    assert [Path(folder).is_dir() for folder in table.obsolete_paths] == [True, True]
    assert_rows_equal(table.read(), [("a", 2023), ("b", 2024), ("c", 2024)])


def test_expired_versions_are_deleted(spark, path, table):
    stale_writer = Table(spark, path)
    for name in "cdefg":
        table.rewrite(
            table.partitions([2024]), create_df(spark, [(name, 2024)], SCHEMA)
        )
    assert_rows_equal(spark.read.parquet(path).select("name"), [("a",), ("f",), ("g",)])
    assert len(list(Path(path).glob("_commits/*.json"))) == 2
    with pytest.raises(FileExistsError):
        stale_writer.append(create_df(spark, [("h", 2024)], SCHEMA))


def test_preexisting_files_are_listed_as_obsolete_but_not_deleted(
    spark, path, table, tmp_path
):
    copied_table = Table(
        spark, shutil.copytree(path, tmp_path / "copy"), keep_versions=1
    )
    copied_table.replace(create_df(spark, [("c", 2025)], SCHEMA))
    assert_rows_equal(
        spark.read.parquet(*copied_table.obsolete_paths), [("a", 2023), ("b", 2024)]
    )


def test_reading_missing_table_raises(spark, path):
    with pytest.raises(FileNotFoundError, match="no table"):
        Table(spark, path).read()
