"""Cross-entropy difference (Moore and Lewis, 2010) between a target and a background bigram model.

Both models use the full corpus vocabulary and the same smoothing:

    P(word | previous) = (count(previous, word) + prior * P(word)) / (count(previous) + prior)
    P(word)            = (count(word) + floor) / (tokens + floor * vocabulary)

The background model's ``prior`` and ``floor`` are scaled by the ratio of the two corpus sizes. This
makes the models comparable, like downsampling the background to the target's size, without
discarding data. Each text starts and ends with a boundary token, so every token is predicted once
and used as context once.

The models are not pruned, so they grow with the corpus and stay partitioned. Each document's
bigrams are bucketed by word, then counted and scored in a single step. To avoid skew, frequent
words are salted by the previous word and frequent bigrams by document. Only these hot keys span
multiple buckets, so only their counts are precomputed and broadcast. The losses are then bucketed
by document.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.llm import arrays
from tillroll.llm.blocks import map_blocks, text_of
from tillroll.llm.parcels import PARCEL_FIELDS, map_buckets, pack_parcels
from tillroll.llm.rows import mark, row_key
from tillroll.llm.words import Words, chain_hash
from tillroll.operators.joins import join_aggregated
from tillroll.sources.workspace import materialize

_BOUNDARY_HASH = 1
_FLOOR = 0.5
# Frequent-bigram candidates are sampled at this stride. This affects bucketing only, not scores.
_CANDIDATE_SAMPLE_STRIDE = 251
_MIN_CANDIDATE_COUNT = 4
# The final top-k step runs in one task. Limit it to about this many keys per result row,
# regardless of corpus size.
_CONTENDERS = 16
# Losses are summed as fixed-point integers so that results do not depend on row order.
_UNITS_PER_BIT = 2**18
_COUNT_FIELDS = "is_word boolean, key long, background long, target long"
_LOSS_FIELDS = "document long, tokens long, background long, target long"


class _Tokens(NamedTuple):
    """A tokenized block of texts. ``word`` and ``previous`` index the all-negative ``hashes``."""

    hashes: np.ndarray
    word: np.ndarray
    previous: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        words = Words.split(pc.utf8_lower(texts))
        hashes = np.append(words.vocabulary_hashes.view(np.int64), _BOUNDARY_HASH) | -(
            2**63
        )
        codes = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
        return cls(
            hashes,
            codes,
            np.roll(codes, 1),
            arrays.lengths_to_offsets(words.lengths + 1),
        )

    def bigrams(self, positions=slice(None)) -> np.ndarray:
        pairs = self.hashes[self.previous[positions]], self.hashes[self.word[positions]]
        return chain_hash(*pairs).view(np.int64)

    def count(
        self, values: np.ndarray, in_target: pa.Array, size: int
    ) -> list[np.ndarray]:
        """Count tokens per value, over all texts and over the target texts."""
        target_mask = np.repeat(
            in_target.to_numpy(zero_copy_only=False), np.diff(self.offsets)
        )
        return [
            np.bincount(subset, minlength=size)
            for subset in (values, values[target_mask])
        ]


class _DocumentBigrams(NamedTuple):
    """The distinct bigrams of each document, with per-document counts.

    Frequent words are encoded by rank, which is more compact, and all other words by hash.
    """

    word: np.ndarray
    previous: np.ndarray
    document: np.ndarray
    in_target: np.ndarray
    own_word_count: np.ndarray
    own_count: np.ndarray


@dataclass(frozen=True)
class _Common:
    """Hashes in descending frequency order, with background (row 0) and target (row 1) counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def top(cls, key_counts: DataFrame, k: int, total: int = 0) -> "_Common":
        """Collect the ``k`` most frequent keys, using the ``total`` count to prune rare ones."""
        candidates = key_counts.where(F.col("background") >= total // (_CONTENDERS * k))
        table = candidates.orderBy(F.desc("background"), "key").limit(k).toArrow()
        counts = np.array([table[name].to_numpy() for name in ("background", "target")])
        return cls(table["key"].to_numpy(), counts)

    def hashes(self, word_ids: np.ndarray) -> np.ndarray:
        hashes = word_ids.copy()
        hashes[word_ids >= 0] = self.keys[word_ids[word_ids >= 0]]
        return hashes


@dataclass(frozen=True)
class _CorpusModels:
    """Corpus-wide statistics and parameters needed to score each bucket."""

    prior: float
    vocabulary: int
    tokens: tuple[int, int]
    bucket_tokens: int
    words: _Common
    bigrams: _Common

    def deal(self, texts: pa.Array, *metadata: pa.Array) -> list:
        """Assign a block's bigram entries to buckets and pack them as parcels."""
        tokens = _Tokens.of(texts)
        doc_indices = arrays.get_parent_indices(tokens.offsets)
        doc_word_codes = _factorize(doc_indices.astype(np.int64) << 32 | tokens.word)
        doc_bigram_codes = _factorize(
            doc_word_codes.astype(np.int64) << 32 | tokens.previous
        )
        positions = np.flatnonzero(
            np.diff(np.maximum.accumulate(doc_bigram_codes), prepend=-1)
        )
        in_target, doc_keys, partition_ids = (
            np.asarray(col)[doc_indices[positions]] for col in metadata
        )
        ranks = _lookup_indices(self.words.keys, tokens.hashes)
        word_ids = np.where(ranks >= 0, ranks, tokens.hashes)
        entries = _DocumentBigrams(
            word_ids[tokens.word[positions]],
            word_ids[tokens.previous[positions]],
            doc_keys,
            in_target,
            np.bincount(doc_word_codes)[doc_word_codes[positions]],
            np.bincount(doc_bigram_codes),
        )
        bucket_keys = tokens.bigrams(positions)
        is_frequent = _lookup_indices(self.bigrams.keys, bucket_keys) >= 0
        bucket_keys[is_frequent] = (doc_keys + partition_ids)[is_frequent]
        bucket_keys = np.where(entries.word < 0, entries.word, bucket_keys)
        return pack_parcels(np.array(entries), self._bucket(bucket_keys))

    def score(self, buckets: Iterator[np.ndarray]) -> Iterator[list]:
        """Yield per-document token counts and losses for these buckets, packed as parcels."""
        sums = np.zeros((4, 0), np.int64)
        for entries in buckets:
            sums = _sum_by_document(
                np.hstack([sums, self._losses(_DocumentBigrams(*entries))])
            )
            if sums.shape[1] > self.bucket_tokens:
                yield pack_parcels(sums, self._bucket(sums[0]))
                sums = sums[:, :0]
        yield pack_parcels(sums, self._bucket(sums[0]))

    def _bucket(self, bucket_keys: np.ndarray) -> np.ndarray:
        return chain_hash(bucket_keys, bucket_keys) % (
            self.tokens[0] // self.bucket_tokens + 1
        )

    def _losses(self, entries: _DocumentBigrams) -> list[np.ndarray]:
        """Count a bucket's words and bigrams and compute each entry's loss under both models."""
        pairs = self.words.hashes(entries.previous), self.words.hashes(entries.word)
        hashes = chain_hash(*pairs).view(np.int64)
        word_codes = _factorize(entries.word)
        bigram_codes = _factorize(hashes)
        ranks = _lookup_indices(self.bigrams.keys, hashes)
        result = [entries.document, entries.own_count]
        for model, in_model in enumerate((1, entries.in_target)):
            doc_counts = entries.own_count * in_model
            word_count = _totals(
                word_codes, doc_counts, entries.word, self.words.counts[model]
            )
            bigram_count = _totals(
                bigram_codes, doc_counts, ranks, self.bigrams.counts[model]
            )
            word_count -= entries.own_word_count * in_model
            bigram_count -= doc_counts
            scale = max(self.tokens[model], 1) / max(self.tokens[1], 1)
            prior, floor = self.prior * scale, _FLOOR * scale
            unigram_prob = (word_count + floor) / (
                self.tokens[model] + floor * self.vocabulary
            )
            # Apply the next token's denominator here, where its context word's count is known.
            bits = np.log2((word_count + prior) / (bigram_count + prior * unigram_prob))
            result.append(
                np.rint(bits * _UNITS_PER_BIT).astype(np.int64) * entries.own_count
            )
        return result


def _sum_by_document(losses: np.ndarray) -> np.ndarray:
    """Group records by document key (the first field) and sum the remaining fields."""
    losses = losses.take(np.argsort(losses[0]), axis=1)
    starts = arrays.find_run_offsets(losses[0])[:-1]
    return np.vstack([losses[0, starts], np.add.reduceat(losses[1:], starts, axis=1)])


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as integer codes in order of first occurrence."""
    return pa.array(keys).dictionary_encode().indices.to_numpy()


def _lookup_indices(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pc.index_in(keys, value_set=pa.array(table)).fill_null(-1).to_numpy()


def _totals(
    groups: np.ndarray,
    counts: np.ndarray,
    ranks: np.ndarray,
    broadcast_counts: np.ndarray,
):
    """Return each entry's corpus count: its local group sum, or the broadcast count if frequent."""
    totals = np.bincount(groups, counts)[groups]
    totals[ranks >= 0] = broadcast_counts[ranks[ranks >= 0]]
    return totals


def _count_words_and_candidates(texts: pa.Array, in_target: pa.Array) -> list:
    tokens = _Tokens.of(texts)
    candidates = tokens.bigrams(slice(None, None, _CANDIDATE_SAMPLE_STRIDE))
    keys = np.concatenate([tokens.hashes, candidates])
    background, target = tokens.count(tokens.word, in_target, len(keys))
    is_word = np.arange(len(keys)) < len(tokens.hashes)
    return [is_word, keys, np.where(is_word, background, 1), target]


def _count_bigrams(keys: np.ndarray, texts: pa.Array, in_target: pa.Array) -> list:
    tokens = _Tokens.of(texts)
    counts = tokens.count(
        _lookup_indices(keys, tokens.bigrams()) + 1, in_target, len(keys) + 1
    )
    seen = np.flatnonzero(counts[0][1:])
    return [
        np.zeros(len(seen), bool),
        keys[seen],
        *(column[seen + 1] for column in counts),
    ]


def _aggregate_counts(docs: DataFrame, count_fn) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("background", "target")]
    counts = map_blocks(docs.select("text", "in_target"), count_fn, _COUNT_FIELDS)
    return counts.groupBy("is_word", "key").agg(*sums)


def _fit_models(
    docs: DataFrame, prior: float, max_common: int, bucket_tokens: int
) -> _CorpusModels:
    counts = materialize(_aggregate_counts(docs, _count_words_and_candidates))
    word_counts = counts.where("is_word")
    totals = word_counts.agg(F.count("*"), F.sum("background"), F.sum("target")).first()
    vocab_size, background_tokens, target_tokens = (total or 0 for total in totals)
    candidates = counts.where(
        ~F.col("is_word") & (F.col("background") >= _MIN_CANDIDATE_COUNT)
    )
    models = _CorpusModels(
        prior,
        vocab_size,
        (background_tokens, target_tokens),
        bucket_tokens,
        _Common.top(word_counts, max_common, background_tokens),
        _Common.top(
            candidates, max_common, background_tokens // _CANDIDATE_SAMPLE_STRIDE
        ),
    )
    exact_counts = _aggregate_counts(docs, partial(_count_bigrams, models.bigrams.keys))
    return replace(models, bigrams=_Common.top(exact_counts, max_common))


def _add_document_key(docs: DataFrame, in_target: Column) -> DataFrame:
    """Add a ``document`` key: the id (usually compact) if numeric and unique, else the row key."""
    numeric_id = F.col("doc_id").try_cast("long")
    duplicate_ids = docs.groupBy(numeric_id).count().where("count > 1").drop("count")
    labeled = docs.select(
        "doc_id", "text", F.coalesce(in_target, F.lit(False)).alias("in_target")
    )
    doc_key = F.coalesce(F.when(~F.col("repeated"), numeric_id), row_key()).alias(
        "document"
    )
    flagged = mark(labeled, numeric_id, duplicate_ids, "repeated", reused=True)
    return flagged.select("doc_id", text_of().alias("text"), "in_target", doc_key)


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    prior: float = 1000.0,
    max_common: int = 2**18,
    bucket_tokens: int = 500_000,
) -> DataFrame:
    """Return (doc_id, in_target, n_tokens, target_bits, background_bits, score) per document.

    The target model is fitted on rows where ``in_target`` is true, and the background model on all
    rows. ``score`` is the target loss minus the background loss, in bits per token, so lower means
    more similar to the target. Scoring is leave-one-out: a document's own words and bigrams are
    subtracted from the counts, but not from the totals, and its duplicates are still counted.
    Tokens are lowercased words split on ASCII whitespace and identified by 63-bit hashes, plus a
    boundary token. Null and empty texts contain only the boundary token. If there are no target
    rows, the target model is uniform.

    ``max_common`` limits the number of words and bigrams that are broadcast, and ``bucket_tokens``
    controls how much data a task holds in memory at once. Neither affects the scores.
    """
    check_between(1e-9, prior=prior)
    check_between(1, max_common=max_common, bucket_tokens=bucket_tokens)
    keyed_docs = _add_document_key(docs, in_target)
    models = _fit_models(keyed_docs, prior, max_common, bucket_tokens)
    # The input partition id is only used as a salt for heavily duplicated rows.
    texts = keyed_docs.select("text", "in_target", "document", F.spark_partition_id())
    entries = map_blocks(texts, models.deal, PARCEL_FIELDS)
    scored = map_buckets(
        entries, len(_DocumentBigrams._fields), models.score, PARCEL_FIELDS
    )
    losses = map_buckets(scored, 4, partial(map, _sum_by_document), _LOSS_FIELDS)
    metadata = materialize(keyed_docs.drop("text"))
    losses = losses.join(metadata.groupBy("document").count(), "document")
    normalizer = F.col("tokens") * _UNITS_PER_BIT
    return join_aggregated(metadata, losses, ["document"]).select(
        "doc_id",
        "in_target",
        F.expr("tokens div count").alias("n_tokens"),
        (F.col("target") / normalizer).alias("target_bits"),
        (F.col("background") / normalizer).alias("background_bits"),
        ((F.col("target") - F.col("background")) / normalizer).alias("score"),
    )
