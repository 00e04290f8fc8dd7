"""Quality filtering by weak supervision: rules vote or abstain, and no single rule is decisive.

Rule accuracies are estimated without labels, from rule agreement across the corpus, using
expectation-maximisation (Dawid and Skene, 1979). The fit needs only the document count per vote
pattern, and the number of patterns is bounded by the rule count regardless of corpus size. Each
document is then scored with the posterior probability that it is good.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.llm import arrays
from tillroll.llm.blocks import add_computed_columns
from tillroll.llm.words import Words, chain_hash
from tillroll.sources.workspace import materialize

# Each rule has three outcomes, so this caps the number of vote patterns at 3**12 = 531,441.
MAX_RULES = 12
QUALITY_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in these words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of five that occur twice or more",
    "n_distinct_words": "different words",
    "n_short_words": "words of two or three letters, as function words are",
    "n_plain_words": "words of letters, with one punctuation mark at most",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end a sentence",
}

_SYMBOL_MASK = np.isin(np.arange(256), list(b"#*$%&|<>"))
_ASCII_WHITESPACE = " \t\n\v\f\r"
_REPEAT_WIDTH = 5
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LabelingRule:
    """A rule that votes -1 if SQL predicate ``bad`` is true, else 1 if ``good`` is true, else 0."""

    name: str
    bad: str = "false"
    good: str = "false"

    @property
    def vote(self) -> Column:
        """The vote as a column expression. Null predicates are treated as false."""
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


LABELING_RULES = (
    LabelingRule("length", "n_words < 10", "n_words >= 50"),
    LabelingRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    LabelingRule("symbols", "n_symbols > 0.1 * n_words"),
    LabelingRule("capitals", "n_capital_words > 0.5 * n_words"),
    LabelingRule(
        "plain_words", "n_plain_words < 0.7 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabelingRule(
        "function_words",
        "n_words >= 30 AND n_short_words < 0.05 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
    LabelingRule(
        "closed_lines",
        "n_closed_lines < 0.5 * n_lines",
        "n_closed_lines > 0.9 * n_lines",
    ),
    LabelingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", "n_repeat_words > 0.2 * n_words"),
    LabelingRule("vocabulary", "n_distinct_words < 0.3 * least(n_words, 1000)"),
)


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    vocabulary = words.vocabulary
    word_lengths = pc.utf8_length(words.vocabulary)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        values = word_values.to_numpy(zero_copy_only=False)[words.codes]
        return arrays.reduce_lists(np.add, values, words.offsets)

    starts, hashes = words.ngrams(_REPEAT_WIDTH)
    ngrams = pa.array(chain_hash(words.owners[starts], hashes)).dictionary_encode()
    ngrams = ngrams.indices.to_numpy()
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[
        starts[np.bincount(ngrams)[ngrams] > 1, None] + np.arange(_REPEAT_WIDTH)
    ] = True
    data, byte_offsets = arrays.from_binary(texts)
    return {
        "n_words": words.lengths,
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_SYMBOL_MASK[data]), byte_offsets)
        ),
        "n_repeat_words": arrays.reduce_lists(np.add, is_repeated, words.offsets),
        "n_distinct_words": _count_distinct_per_text(words),
        "n_short_words": sum_per_text(
            pc.match_substring_regex(vocabulary, r"^\pL{2,3}$")
        ),
        "n_plain_words": sum_per_text(
            pc.match_substring_regex(vocabulary, r"^\pL[\pL\pM'’-]*\pP?$")
        ),
        "n_capital_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(vocabulary), pc.greater(word_lengths, 1))
        ),
    }


def _count_distinct_per_text(tokens: Words) -> np.ndarray:
    pairs = np.sort(tokens.owners.astype(np.int64) << 32 | tokens.codes)
    return np.diff(np.searchsorted(arrays.find_run_offsets(pairs), tokens.offsets))


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    split = pc.split_pattern(texts, "\n")
    is_blank = pc.equal(pc.ascii_ltrim(split.values, _ASCII_WHITESPACE), "")
    lines = Words.of(
        pa.ListArray.from_arrays(split.offsets, pc.if_else(is_blank, "", split.values))
    )
    last_chars = pc.utf8_slice_codeunits(
        pc.ascii_rtrim(lines.vocabulary, _ASCII_WHITESPACE), -1
    )
    ends_sentence = pc.is_in(last_chars, pa.array(list('.!?"”»。！？'))).to_numpy(
        zero_copy_only=False
    )
    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - _count_distinct_per_text(lines),
        "n_closed_lines": arrays.reduce_lists(
            np.add, ends_sentence[lines.codes], lines.offsets
        ),
    }


def _compute_metrics(texts: pa.Array) -> list:
    metrics = _compute_word_metrics(texts) | _compute_line_metrics(texts)
    return [metrics[name] for name in QUALITY_METRICS]


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``QUALITY_METRICS`` columns. All are 0 for null or empty text."""
    return add_computed_columns(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model parameters.

    ``good_share`` is the fraction of good documents, and ``chances[rule, vote + 1, is_good]`` is
    the probability of each vote given the document's class.
    """

    rules: Sequence[LabelingRule]
    good_share: float
    chances: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        joint = self.chances * [1 - self.good_share, self.good_share]
        correct = joint[:, 0, 0] + joint[:, 2, 1]
        incorrect = joint[:, 0, 1] + joint[:, 2, 0]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    @property
    def log_odds(self) -> tuple[float, np.ndarray]:
        """The prior log odds of the good class, and the log-likelihood ratio per rule and vote."""
        prior_log_odds = float(np.log(self.good_share / (1 - self.good_share)))
        return prior_log_odds, np.log(self.chances[:, :, 1] / self.chances[:, :, 0])

    @property
    def quality(self) -> Column:
        """The posterior probability that a document is good, given its metric columns."""
        prior_log_odds, log_ratios = self.log_odds
        terms = (
            F.lit(row.tolist())[rule.vote + 1]
            for rule, row in zip(self.rules, log_ratios)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(prior_log_odds))))


def _get_prior_vote_probabilities(rule: LabelingRule) -> np.ndarray:
    """Return a rule's prior vote probabilities, which also determine which latent class is good."""
    negative_probs = [0.3, 0.003] if rule.bad != "false" else [1e-9, 1e-9]
    positive_probs = [0.3, 0.6] if rule.good != "false" else [1e-9, 1e-9]
    return np.array(
        [negative_probs, 1 - np.add(negative_probs, positive_probs), positive_probs]
    )


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    prior_weight: float = 0.02,
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows.

    The prior assumes that rules are mostly correct. Its weight per class is ``prior_weight`` as a
    fraction of the corpus, regardless of corpus size. This prevents a corpus with no bad documents
    from being split into two spurious classes.
    """
    check_between(1, MAX_RULES, rules=len(rules))
    check_between(1e-9, prior_weight=prior_weight)
    pattern_counts = metrics.groupBy(
        F.array(*(rule.vote for rule in rules)).alias("votes")
    ).count()
    table = pattern_counts.toArrow()
    outcomes = (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules)) + 1
    )
    order = np.lexsort(outcomes.T)
    outcomes, counts = outcomes[order], table["count"].to_numpy()[order]
    frequencies = counts / max(counts.sum(), 1)

    prior_probs = np.array([_get_prior_vote_probabilities(rule) for rule in rules])
    model = LabelModel(tuple(rules), 0.5, prior_probs)
    for _ in range(_MAX_ITERATIONS):
        prior_log_odds, log_ratios = model.log_odds
        posterior = 1 / (
            1
            + np.exp(
                -prior_log_odds
                - log_ratios[np.arange(len(rules)), outcomes].sum(axis=1)
            )
        )
        masses = [frequencies * (1 - posterior), frequencies * posterior]
        observed = [
            np.transpose([np.bincount(votes, mass, 3) for mass in masses])
            for votes in outcomes.T
        ]
        expected = np.array(observed) + prior_weight * prior_probs
        class_totals = expected[0].sum(axis=0)
        previous_model = model
        model = LabelModel(
            model.rules,
            float(class_totals[1] / class_totals.sum()),
            expected / class_totals,
        )
        if np.abs(model.chances - previous_model.chances).max() < 1e-9:
            break
    return model


def apply_label_model(
    metrics: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the probability of being good) and ``kept`` (``quality >= min_quality``)."""
    scored = metrics.withColumn("quality", model.quality)
    return scored.withColumn("kept", F.col("quality") >= min_quality)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Return doc_id, ``QUALITY_METRICS``, quality and kept per document, scanning the text once.

    Null and empty texts are scored as having no words. Duplicate rows are counted separately.
    """
    metrics = materialize(
        add_quality_metrics(docs.select("doc_id", "text")).drop("text")
    )
    return apply_label_model(metrics, fit_label_model(metrics, rules), min_quality)
