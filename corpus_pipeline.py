"""Corpus pipeline: filter toxicity, deduplicate, decontaminate, redact secrets and tokenize.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory holding ``documents``,
``labels`` and ``benchmark``. Every stage but the last preserves its input columns. Null and
empty texts pass every filter and encode to zero tokens. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, decontamination, jaccard, secret_scan, toxicity
from tillroll.llm.blocks import text_of
from tillroll.llm.jobs import BYTE_BPE_FILE, read_table, resolve_tokenizer_path
from tillroll.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    labels_df = read_table(spark, sf_dir, "labels")
    train_df = toxicity.labelled_sample(read_table(spark, sf_dir), labels_df)
    packed_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = toxicity.score_toxicity(packed_df, toxicity.fit_toxicity(train_df))
    return scored_df.where("predicted = 0").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(width=5, threshold=0.8)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` where the text changed."""
    redacted_df = secret_scan.redact_secrets(
        docs.select("text", F.struct("*").alias("row"))
    )
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        updated_row = updated_row.withField(
            "n_chars", F.coalesce(new_length, "row.n_chars")
        )
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with byte-level BPE.

    Returns (doc_id, n_tokens, token_ids, lossless), where ``lossless`` is true if the token ids
    decode back to the input text.
    """
    encoded_df = bpe.encode(
        docs, bpe.load_codec(resolve_tokenizer_path(BYTE_BPE_FILE)), round_trip=True
    )
    is_lossless = F.col("decoded") == text_of().cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", is_lossless.alias("lossless")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
