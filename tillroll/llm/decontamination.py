"""Finding benchmark passages in a corpus by spaced seeds, with built-in functions only.

A seed is the hash of a few words, picked by a mask that ignores the positions between them. A
substituted word spoils only the seeds that read it, so a few masks are certain to hit every window
with few substitutions. Corpus seeds are joined with benchmark seeds, and the words around each hit
are then compared one by one.

The corpus is read once and never shuffled: a Bloom filter of the benchmark's seeds, whose size is
fixed, stops nearly all seeds in the scan. Only the rest go on to the join, with their neighbours.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.llm.blocks import text_of
from tillroll.llm.rows import drop_rows, row_key
from tillroll.operators.joins import HotKeys, join_aggregated, salted_join
from tillroll.sizing import fits_broadcast_with_repeats
from tillroll.sources.workspace import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_BITS_PER_SEED = 3


@dataclass(frozen=True)
class OverlapRule:
    """Texts overlap if some ``window`` words in a row agree, but for at most ``substitutions``.

    In a mask, ``#`` reads a word and ``-`` ignores one. The masks are checked to find every such
    overlap. A benchmark item shorter than the window must agree as a whole, with as many
    substitutions as the masks are sure to find. One shorter than every mask matches nothing,
    because so few words agree by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####--##", "##-#-###")

    def __post_init__(self):
        check_between(0, substitutions=self.substitutions)
        if not all(re.fullmatch("#([#-]*#)?", mask) for mask in self.masks):
            raise ValueError("a mask consists of # and -, and begins and ends with #")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError("these masks would miss some overlaps")

    @property
    def read_positions(self) -> list[list[int]]:
        """The positions that each mask reads."""
        return [
            [at for at, sign in enumerate(mask) if sign == "#"] for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """How many words before a seed a window that holds it can begin."""
        return self.window - min(map(len, self.masks))

    def tolerance(self, length: int) -> int:
        """The most substitutions that leave a seed of ``length`` words intact, or else -1."""
        seeds = [
            {start + at for at in positions}
            for positions in self.read_positions
            for start in range(length - positions[-1])
        ]
        for count in range(self.substitutions + 1):
            for changed in combinations(range(length), count):
                if not any(seed.isdisjoint(changed) for seed in seeds):
                    return count - 1
        return self.substitutions

    def needed(self, item_words: Column) -> Column:
        """How many words of a window must agree with an item of this length."""
        by_length = [
            length - self.tolerance(length) for length in range(self.window + 1)
        ]
        return F.lit(by_length)[F.least(item_words, F.lit(self.window))]


def _generate_seeds(
    texts: DataFrame, rule: OverlapRule, *keys: Column | str
) -> DataFrame:
    """One row per position and mask: the keys, the text's word hashes, the position, the seed."""
    words = F.regexp_extract_all(F.lower(text_of()), F.lit(WORD_PATTERN), 0)
    hashed = texts.select(
        *keys, F.transform(words, lambda word: F.xxhash64(word)).alias("words")
    )
    last = F.greatest(F.size("words") - 1, F.lit(0))
    placed = hashed.withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    at = F.col("at")
    seeds = [
        F.when(
            at + positions[-1] < F.size("words"),
            F.xxhash64(
                F.lit(number), *(F.get("words", at + offset) for offset in positions)
            ),
        )
        for number, positions in enumerate(rule.read_positions)
    ]
    return placed.withColumn("seed", F.explode(F.array(*seeds))).where(
        F.isnotnull("seed")
    )


def _seed_context(rule: OverlapRule) -> Column:
    """The words of all windows around a seed, with nulls before the start of the text."""
    before = F.least("at", F.lit(rule.reach))
    padding = F.array_repeat(F.lit(None).cast("long"), rule.reach - before)
    return F.concat(
        padding, F.slice("words", F.col("at") - before + 1, before + rule.window)
    )


def _apply_bloom_filter(
    seeds: DataFrame, index: DataFrame, filter_words: int
) -> DataFrame:
    """The seeds that pass a Bloom filter of at most ``filter_words`` 64-bit words."""
    slot = F.pmod("seed", F.lit(filter_words))
    places = [
        F.shiftrightunsigned("seed", 58 - 6 * n) % 64 for n in range(_BITS_PER_SEED)
    ]
    one = F.lit(1).cast("long")
    flags = [F.call_function("shiftleft", one, place.cast("int")) for place in places]
    own_bits = reduce(Column.bitwiseOR, flags)
    bloom = index.groupBy(slot.alias("slot")).agg(F.bit_or(own_bits).alias("bits"))
    present = (slot == F.col("slot")) & (F.col("bits").bitwiseAND(own_bits) == own_bits)
    return seeds.join(F.broadcast(bloom), present, "left_semi")


def _hits(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """Join the seeds with the benchmark's, by broadcast if these are few.

    Otherwise the seeds of a passage that very many documents quote are dealt out over all tasks.
    """
    if fits_broadcast_with_repeats(index):
        return seeds.join(F.broadcast(index), "seed")
    seeds = materialize(seeds)
    return salted_join(seeds, index, ["seed"], hot_left=HotKeys(seeds, ["seed"]))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, filter_words: int
) -> DataFrame:
    check_between(1, filter_words=filter_words)
    index = materialize(
        _generate_seeds(benchmark, rule, "item_id").select(
            "seed",
            "item_id",
            F.col("at").alias("item_at"),
            _seed_context(rule).alias("item_words"),
            rule.needed(F.size("words")).alias("needed"),
        )
    )
    seeds = _apply_bloom_filter(
        _generate_seeds(docs, rule, "doc_id", row_key().alias("row_key")),
        index,
        filter_words,
    )
    hits = _hits(seeds.withColumn("words", _seed_context(rule)), index)
    agreeing = F.filter(
        F.sequence(F.lit(0), F.lit(rule.reach + rule.window - 1)),
        lambda at: F.get("words", at) == F.get("item_words", at),
    )
    windows = hits.withColumn("agreeing", agreeing).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(rule.reach)))
    )
    inside = F.filter(
        "agreeing", lambda at: (at - F.col("shift")).between(0, rule.window - 1)
    )
    verified = windows.withColumn("inside", inside).where(
        F.size("inside") >= F.col("needed")
    )
    first = F.array_min("inside") - rule.reach
    last = F.array_max("inside") - rule.reach
    return (
        verified.groupBy(
            "row_key", "doc_id", "item_id", F.expr("at - item_at").alias("alignment")
        )
        .agg(
            F.min(F.col("at") + first).alias("start"),
            F.max(F.col("at") + last + 1).alias("end"),
            F.min(F.col("item_at") + first).alias("item_start"),
        )
        .drop("alignment")
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_words: int = 2**20,
) -> DataFrame:
    """(doc_id, item_id, start, end, item_start) for each way in which a text and an item align.

    ``benchmark`` has ``item_id`` and ``text``. Positions count words from 0, and the span runs from
    the first agreeing word of the verified windows to after the last. Words are runs of letters
    and digits in lower case, so punctuation and layout hide nothing. Null and empty texts overlap
    with nothing, and repeated rows are reported once.

    ``filter_words`` changes no result. It should be at least a third of the benchmark's words.
    """
    return _compute_overlaps(docs, benchmark, rule, filter_words).drop("row_key")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_words: int = 2**20,
) -> DataFrame:
    """(doc_id, contaminated, n_overlaps, longest_overlap in words) for every document."""
    found = (
        _compute_overlaps(docs, benchmark, rule, filter_words)
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n_overlaps"),
            F.expr("max(end - start) AS longest_overlap"),
        )
    )
    flagged = join_aggregated(
        docs.select("doc_id", row_key().alias("row_key")), found, ["row_key"], "left"
    )
    return flagged.select(
        "doc_id",
        F.isnotnull("n_overlaps").alias("contaminated"),
        "n_overlaps",
        "longest_overlap",
    ).fillna(0, ["n_overlaps", "longest_overlap"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    filter_words: int = 2**20,
) -> DataFrame:
    """The documents that overlap with no item of the benchmark; see ``find_overlaps``."""
    return drop_rows(
        docs, _compute_overlaps(docs, benchmark, rule, filter_words).select("row_key")
    )
