"""Synthetic documents and shared helpers for the corpus operator tests."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, to_tuples

SCHEMA = "doc_id long, text string"


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = "ba ne ko lu mi ta ve do ga pe fu ri".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 3)))

    separators = [" "] * 20 + [". ", ", ", ".\n"]
    return (
        "".join(generate_word() + rng.choice(separators) for _ in range(num_words - 1))
        + generate_word()
        + "."
    )


# Null and empty values, duplicate rows and ids, unusual characters and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r "),
    (None, None),
    (None, generate_text(30, 1)),
    (None, generate_text(31, 2)),
    (4, generate_text(40, 3)),
    (4, generate_text(40, 3)),
    (5, generate_text(40, 4)),
    (5, generate_text(45, 5)),
    (-(2**63), "one"),
    (2**63 - 1, "Ünḯcode 漢字 😀\x00\x1c İstanbul ΣΑΣ it's <|endoftext|>"),
    (6, generate_text(60_000, 6)),
    (7, "x" * 20_000),
]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, SCHEMA)


def create_numbered_docs_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_docs_df(spark, enumerate(texts))


def add_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add dummy columns whose names collide with output and intermediate columns."""
    default_cols = (
        "count",
        "row",
        "row_key",
        "words",
        "size",
        "key",
        "score",
        "n_tokens",
        "a.b",
    )
    return df.withColumns(
        {name: F.lit("clutter") for name in (*default_cols, *extra_cols)}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()
