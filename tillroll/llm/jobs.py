"""Corpus jobs over a data directory with ``documents``, ``labels`` and ``benchmark`` tables.

Each job returns one row per document. Large outputs are represented by a digest, which can be used
to compare results across runs or tools.
"""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    cross_entropy,
    decontamination,
    jaccard,
    quality,
    secret_scan,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from tillroll.llm.library_tokenizer import LibraryTokenizer
from tillroll.llm.rows import mark
from tillroll.sources.workspace import scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table from its Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename)


def get_job_sql(job_name: str) -> str:
    """Return the equivalent DuckDB query for a job. Only jobs expressible in SQL have one."""
    return (files(__package__) / "sql" / f"{job_name}.sql").read_text()


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = 8000
) -> DataFrame:
    """Train a toxicity model on up to ``max_examples`` labelled documents and score the corpus.

    A quarter of the ids are flagged ``held_out``, and their labels are reserved for evaluation.
    Returns doc_id, held_out, score and predicted.
    """
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    examples = toxicity.labelled_sample(
        docs, labels.where(~_is_held_out()), max_examples
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(examples, max_examples)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def sentence_token_counts(
    spark: SparkSession,
    data_dir: str,
    rule: str = "majority",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and per sentence, for planning chunk boundaries.

    Returns doc_id, n_tokens, and sections: an array of (name, start, end, tokens, crossing).
    """
    codec = bpe.load_codec(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    counts = token_counts.count_by_section(
        read_table(spark, data_dir), codec, rule=rule
    )
    return counts.select("doc_id", "n_tokens", "sections")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again.

    Returns doc_id, n_tokens, and the SHA-256 of the ids (as little-endian 32-bit integers) and of
    the decoded bytes.
    """
    codec = bpe.load_codec(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return bpe.encode(
        read_table(spark, data_dir), codec, packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, with a two-word tolerance.

    Returns doc_id, contaminated, n_overlaps and longest_overlap.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_table(spark, data_dir), benchmark)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    Returns doc_id, a count per pattern kind, base_sha256 (a digest of the pattern findings), and
    spans, which also includes findings confirmed by structural validation.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    kinds = secret_scan.PATTERN_KINDS
    return secret_scan.find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(secret_scan.format_findings(filter_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_findings(F.col("secrets")).alias("spans"),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, added_shards: int = 0
) -> DataFrame:
    """Assign each document to a shard by id, both before and after adding one more shard.

    The tree has two regions, two racks per region and two shards per rack, plus ``added_shards``.
    Returns doc_id, size (text bytes plus a separator), text_crc32, law (always ``key``, since
    placement depends only on the id), shard, slot and grown_shard. Null text is treated as empty.
    """
    tree = sharding.build_uniform_tree(8)
    text = F.coalesce("text", F.lit(""))
    for _ in range(added_shards):
        tree = sharding.add_shard(tree)
    metadata = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.shard_for_key(F.col("doc_id"), sharding.add_shard(tree))
    sharded = sharding.assign_shards(metadata, tree)
    return sharded.select(
        *metadata.columns, "shard", "slot", grown_shard.alias("grown_shard")
    )


def packed_token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_id: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenised corpus as Simple-8b files ordered by document id, and read it back.

    Returns doc_id, start, n_tokens (including ``end_id``) and the CRC-32 of the token ids as
    little-endian 32-bit integers, all read from the files. If ``out_dir`` is omitted, the files are
    temporary and are deleted when the application exits.
    """
    output_path = out_dir or scratch_folder(spark)
    tokenizer = LibraryTokenizer(resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir))
    token_files.write_tokens(
        read_table(spark, data_dir), output_path, tokenizer.encode, end_id
    )
    return token_files.read_tokens(spark, output_path, packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns doc_id, n_shingles, component_id and n_links.
    """
    return jaccard.jaccard_join(
        read_table(spark, data_dir), jaccard.SimilarityConfig(width, threshold)
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the target set and the corpus.

    The target set consists of the documents labelled as good.
    Returns doc_id, in_target, n_tokens, target_bits, background_bits and score; lower is better.
    """
    target_ids = (
        read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    )
    docs = read_table(spark, data_dir).select("doc_id", "text")
    flagged = mark(docs, F.col("doc_id"), target_ids, "in_target", reused=True)
    return cross_entropy.cross_entropy_difference(flagged, F.col("in_target"))


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_quality: float = 0.5
) -> DataFrame:
    """Compute quality metrics and flag the documents to keep according to the label model.

    ``base_failed`` is a hard filter that overrides the votes: fewer than 10 words, or over 20% of
    words in repeated phrases. Returns doc_id, five of the metrics, base_failed, kept and quality.
    """
    failed_sql = "(n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"
    return quality.assess_quality(
        read_table(spark, data_dir), min_quality=min_quality
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{failed_sql} AS base_failed",
        f"kept AND NOT {failed_sql} AS kept",
        "quality",
    )


JOBS = (
    toxicity_scores,
    sentence_token_counts,
    bpe_round_trip,
    benchmark_contamination,
    secret_findings,
    shard_placement,
    packed_token_files,
    near_duplicate_components,
    target_likeness,
    quality_verdicts,
)
