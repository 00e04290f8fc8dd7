"""Test that spaced-seed matching finds exactly the overlaps defined by the overlap rule."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    create_numbered_docs_df,
    generate_text,
    run_duckdb_sql,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    create_df,
    get_query_plan,
    settings,
    to_tuples,
)
from tillroll.llm import decontamination, jobs
from tillroll.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_WORDS = [f"q{i}" for i in range(30)]


def create_benchmark_df(spark, *items: tuple):
    return create_df(spark, items, "item_id long, text string")


def substitute_words(words: list[str], positions) -> str:
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_matches_at_most_two_substitutions_at_any_position(spark, filter_words):
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        "before " * (n % 9) + substitute_words(BENCHMARK_WORDS[4:17], positions)
        for n, positions in enumerate(edits)
    ]
    benchmark_df = create_benchmark_df(spark, (0, " ".join(BENCHMARK_WORDS)))
    with settings(spark, LARGE_DATA_CONF):
        flagged_df = flag_contaminated(
            create_numbered_docs_df(spark, texts),
            benchmark_df,
            filter_words=filter_words,
        )
        expected = [
            (doc_id, len(positions) <= 2) for doc_id, positions in enumerate(edits)
        ]
        assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected)


def test_find_overlaps_ignores_case_and_punctuation(spark):
    text = (
        "Two words: "
        + substitute_words(BENCHMARK_WORDS[5:], {6, 13}).upper().replace(" ", ",\n")
        + " and on"
    )
    overlaps_df = find_overlaps(
        create_numbered_docs_df(spark, [text]),
        create_benchmark_df(spark, (7, " ".join(BENCHMARK_WORDS))),
    )
    assert_rows_equal(overlaps_df, [(0, 7, 2, 27, 5)])


def test_short_benchmark_item_requires_full_match(spark):
    benchmark_df = create_benchmark_df(
        spark, (8, " ".join(BENCHMARK_WORDS[:8])), (7, " ".join(BENCHMARK_WORDS[10:17]))
    )
    texts = [" ".join(BENCHMARK_WORDS), substitute_words(BENCHMARK_WORDS, {3})]
    assert_rows_equal(
        find_overlaps(create_numbered_docs_df(spark, texts), benchmark_df),
        [(0, 8, 0, 8, 0)],
    )


def test_salted_join_spreads_hot_passage_across_partitions(spark, monkeypatch):
    original_join = decontamination.salted_join
    partition_sizes = []

    def spy_salted_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        partition_sizes.extend(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(decontamination, "salted_join", spy_salted_join)
    passage = " ".join(BENCHMARK_WORDS[:8])
    texts = [
        f"{generate_text(9, n)} {passage if n % 3 == 0 else ''}" for n in range(1500)
    ]
    with settings(spark, LARGE_DATA_CONF | {"spark.sql.adaptive.enabled": False}):
        flagged_df = flag_contaminated(
            create_numbered_docs_df(spark, texts),
            create_benchmark_df(spark, (0, passage)),
        )
        expected = [(n, n % 3 == 0) for n in range(1500)]
        assert_rows_equal(flagged_df.select("doc_id", "contaminated"), expected)
    assert len(partition_sizes) == 4 and max(partition_sizes) < sum(partition_sizes) / 2


def test_rejects_lossy_or_malformed_masks():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("######",))
    with pytest.raises(ValueError, match="consists of"):
        OverlapRule(masks=("-##",))


def test_drops_only_contaminated_edge_case_rows(spark):
    tail = " ".join(generate_text(60_000, 6).split()[-20:])
    items = [
        (None, generate_text(30, 1)),
        *[(1, generate_text(45, 5))] * 2,
        (2, tail),
        (3, None),
        (4, ""),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS), "seed", "at", "item_id"
    )
    items = add_conflicting_columns(
        create_benchmark_df(spark, *items), "doc_id", "seed"
    )
    contaminated_texts = {
        generate_text(30, 1),
        generate_text(45, 5),
        generate_text(60_000, 6),
    }
    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts],
    )
    flagged_df = flag_contaminated(docs_df, items).select("doc_id", "contaminated")
    assert_rows_equal(
        flagged_df,
        [(doc_id, text in contaminated_texts) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_empty_inputs_have_no_overlaps(spark):
    assert flag_contaminated(
        create_docs_df(spark, []),
        create_benchmark_df(spark, (0, " ".join(BENCHMARK_WORDS))),
    ).isEmpty()
    assert_rows_equal(
        flag_contaminated(
            create_numbered_docs_df(spark, ["a"]), create_benchmark_df(spark)
        ),
        [(0, False, 0, 0)],
    )


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, jobs.get_job_sql("benchmark_contamination"))
    result_df = jobs.benchmark_contamination(spark, sample_dir)
    assert result_df.columns == expected.column_names and any(
        expected["contaminated"].to_pylist()
    )
    assert_rows_equal(result_df, to_tuples(expected))
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )
