"""Toxicity scoring with a string-kernel SVM trained on labelled sentences.

A text is scored by its highest-margin words, so an insult is not diluted in a long text. Words are
compared by gapped subsequences, which lets the model recognise inflections and insults with
inserted or deleted letters. Symbols and digits within a word are ignored, and spaced-out letters
are joined.

For texts with several sentences, a clean label applies to every sentence. A toxic label applies to
sentences containing a word whose stem is rare in clean texts, and always to the sentence most
likely to be toxic. The SVM is trained to separate those words from the words of clean sentences,
with hard negative mining between training passes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.llm import arrays
from tillroll.llm.blocks import (
    WordCache,
    add_computed_columns,
    split_into_blocks,
    text_of,
)
from tillroll.llm.string_kernel import FEATURE_BITS, KernelMachine, SubsequenceKernel
from tillroll.llm.words import Words

THRESHOLD = 0.3

# Slope of the logistic function that maps margins to scores. A margin of 0 maps to THRESHOLD.
_SLOPE = 5.0
_MIN_SPACED_LETTERS = 4
# Longer words are split into overlapping windows so that an embedded insult is still detected.
_WINDOW_LETTERS = 32
# Assumed prior rate at which an insult appears in clean text.
_CLEAN_USAGE_RATE = 0.03
# Across a few hundred thousand stems, a log likelihood ratio rarely exceeds this by chance.
_STRONG_EVIDENCE_THRESHOLD = 10.0
_TRAINING_PASSES = 3
_NEW_CLEAN_WORDS = 1200
_MAX_INSULTS = 1200
_POOLING_WEIGHTS = (0.0, 0.2, 0.4, 0.5, 0.6)


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL]+", "")


def _split_into_windows(words: pa.Array) -> pa.ListArray:
    """Split long words into windows with 50% overlap. Other words become single-element lists."""
    long_indices = np.flatnonzero(pc.utf8_length(words).to_numpy() > _WINDOW_LETTERS)
    stride = _WINDOW_LETTERS // 2
    windows = [
        [
            word[start : start + _WINDOW_LETTERS]
            for start in range(0, len(word) - stride, stride)
        ]
        for word in words.take(long_indices).to_pylist()
    ]
    singletons = arrays.to_list_array(words, np.arange(len(words) + 1))
    indices = np.arange(len(words))
    indices[long_indices] = len(words) + np.arange(len(long_indices))
    return pa.concat_arrays([singletons, pa.array(windows, singletons.type)]).take(
        indices
    )


def _extract_terms(words: Words) -> Words:
    """Normalise each text's words, join spaced-out letters and split long words into windows."""
    normalized = _normalize_words(words.vocabulary)
    codes = words.codes.copy()
    letter_idx = np.flatnonzero((pc.utf8_length(normalized).to_numpy() == 1)[codes])
    run_offsets = arrays.find_run_offsets(
        letter_idx - np.arange(len(letter_idx)) + words.owners[letter_idx]
    )
    is_spaced = np.diff(run_offsets) >= _MIN_SPACED_LETTERS
    starts = letter_idx[run_offsets[:-1][is_spaced]]
    lengths = np.diff(run_offsets)[is_spaced]
    letters = normalized.take(codes[arrays.concat_ranges(starts, lengths)])
    joined = pc.binary_join(
        arrays.to_list_array(letters, arrays.lengths_to_offsets(lengths)), ""
    )
    codes[starts] = len(normalized) + np.arange(len(starts))
    windows = Words.of(_split_into_windows(pa.concat_arrays([normalized, joined])))
    terms, offsets = arrays.from_list_array(
        arrays.to_list_array(windows.codes, windows.offsets).take(codes)
    )
    return Words(windows.vocabulary, terms, offsets[words.offsets])


def _baseline_margin(machine: KernelMachine) -> float:
    """Return the margin of a text with no words that resemble an insult."""
    return max(machine.bias, -1.0)


def _top_two_margins(
    margins: np.ndarray, offsets: np.ndarray, min_margin: float
) -> list[np.ndarray]:
    """Return the two highest margins of each text. Modifies ``margins`` in place."""
    highest = arrays.reduce_lists(np.maximum, margins, offsets, min_margin)
    max_indices = np.flatnonzero(margins == np.repeat(highest, np.diff(offsets)))
    margins[
        max_indices[max_indices.searchsorted(offsets[:-1][np.diff(offsets) > 0])]
    ] = min_margin
    return [highest, arrays.reduce_lists(np.maximum, margins, offsets, min_margin)]


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the pooling weight of a text's second-highest word margin.

    That weight, ``corroboration``, is 0 unless texts labelled clean also contain isolated insults.
    """

    machine: KernelMachine
    corroboration: float = 0.0

    def pool(self, highest: np.ndarray, second_highest: np.ndarray) -> np.ndarray:
        """Return each text's margin as the weighted average of its two highest word margins."""
        return highest + self.corroboration * (second_highest - highest)


@dataclass(frozen=True)
class _Sentences:
    """Training sentences, each with its ``terms``, source text index and source text label."""

    terms: Words
    texts: np.ndarray
    toxic: np.ndarray

    @classmethod
    def of(cls, examples: pa.Table) -> "_Sentences":
        vocabularies = []
        codes = []
        lengths = []
        sentence_counts = []
        for (texts,) in (
            block
            for chunk in examples["text"].chunks
            for block in split_into_blocks([chunk])
        ):
            words = Words.split(texts)
            ends_sentence = pc.match_substring_regex(words.vocabulary, r"..[.!?]$")
            ends = (
                np.flatnonzero(
                    ends_sentence.to_numpy(zero_copy_only=False)[words.codes]
                )
                + 1
            )
            sentence_offsets = np.union1d(ends, words.offsets)
            terms = _extract_terms(
                Words(words.vocabulary, words.codes, sentence_offsets)
            )
            codes.append(terms.codes + sum(map(len, vocabularies)))
            vocabularies.append(terms.vocabulary)
            lengths.append(terms.lengths)
            sentence_counts.append(
                np.diff(np.searchsorted(sentence_offsets, words.offsets))
            )
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        offsets = arrays.lengths_to_offsets(np.concatenate(lengths))
        terms = Words(
            merged.dictionary, merged.indices.to_numpy()[np.concatenate(codes)], offsets
        )
        texts = arrays.get_parent_indices(
            arrays.lengths_to_offsets(np.concatenate(sentence_counts))
        )
        return cls(terms, texts, examples["toxic"].to_numpy()[texts])

    def uses(self, toxic: bool) -> np.ndarray:
        """Return each term's frequency under the given label.

        This is the smaller of its document frequency and its number of distinct preceding words,
        so duplicated passages and repeated words do not inflate the count.
        """
        codes = self.terms.codes
        label_mask = np.repeat(self.toxic == toxic, self.terms.lengths)

        def count_distinct(contexts: np.ndarray) -> np.ndarray:
            pairs = contexts[label_mask].astype(np.int64) << 32
            pairs |= codes[label_mask]
            pairs.sort()
            is_first = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
            return np.bincount(
                pairs[is_first].astype(np.int32), minlength=len(self.terms.vocabulary)
            )

        doc_frequency = count_distinct(np.repeat(self.texts, self.terms.lengths))
        return np.minimum(doc_frequency, count_distinct(np.roll(codes, 1)))

    def blamed(self, scores: np.ndarray) -> np.ndarray:
        """For each term, count the toxic sentences in which it has the highest score."""
        order = np.argsort(scores, kind="stable")
        ranks = np.argsort(order).astype(np.int32)[self.terms.codes]
        max_rank = arrays.reduce_lists(
            np.maximum, ranks, self.terms.offsets, np.int32(-1)
        )[self.toxic]
        offsets = arrays.find_run_offsets(self.texts[self.toxic])
        is_text_max = max_rank == np.repeat(
            arrays.reduce_lists(np.maximum, max_rank, offsets), np.diff(offsets)
        )
        is_toxic = (max_rank >= 0) & (
            is_text_max | (scores[order[max_rank]] > _STRONG_EVIDENCE_THRESHOLD)
        )
        return np.bincount(order[max_rank[is_toxic]], minlength=len(scores))


def _log_likelihood_ratios(
    terms: pa.Array, toxic_freq: np.ndarray, clean_freq: np.ndarray
) -> np.ndarray:
    """Return the highest toxic-versus-clean log likelihood ratio among each term and its stems.

    A term that is at least as frequent in clean texts keeps its own ratio, regardless of its stems.
    """
    toxic_fraction = toxic_freq.sum() / (toxic_freq.sum() + clean_freq.sum())
    ratios = toxic_freq * -np.log(toxic_fraction) + clean_freq * np.log(
        _CLEAN_USAGE_RATE
    )
    stem_kernel = SubsequenceKernel((4, 6, 8), max_gaps=0)
    blocks = list(split_into_blocks([terms, np.arange(len(terms))], 2**18))
    stem_ratios = np.zeros(2**FEATURE_BITS)
    max_ratios = ratios.copy()
    for block, indices in blocks:
        for word_ids, features, _ in stem_kernel.occurrences(block):
            np.add.at(stem_ratios, features, ratios[indices[word_ids]])
    for block, indices in blocks:
        for word_ids, features, _ in stem_kernel.occurrences(block):
            np.maximum.at(max_ratios, indices[word_ids], stem_ratios[features])
    return np.where(toxic_freq > clean_freq, max_ratios, ratios)


def _top_positive_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` largest positive values."""
    indices = np.argsort(-values, kind="stable")[:count]
    return indices[values[indices] > 0]


def _augment_insults(
    insults: pa.Array, costs: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Generate variants of the most common insults by inserting a character at each inner position.

    This trains the model to match across gaps. A word's cost is split evenly among its variants.
    """
    variants = (
        (f"{word[:pos]}\ufffd{word[pos:]}", cost / (len(word) - 1))
        for word, cost in zip(insults.to_pylist(), costs)
        for pos in range(1, len(word))
    )
    variant_costs = dict(islice(variants, _MAX_INSULTS))
    return pa.array(list(variant_costs), pa.string()), np.array(
        list(variant_costs.values())
    )


def _train(
    sentences: _Sentences, kernel: SubsequenceKernel, landmarks: int, cost: float
) -> KernelMachine:
    terms = sentences.terms.vocabulary
    toxic_freq = sentences.uses(True)
    clean_freq = sentences.uses(False)
    if not toxic_freq.any() or not clean_freq.any():
        return KernelMachine.constant(kernel, -1.0)
    insult_weights = np.minimum(
        sentences.blamed(_log_likelihood_ratios(terms, toxic_freq, clean_freq)),
        toxic_freq,
    )
    insult_idx = _top_positive_indices(insult_weights, _MAX_INSULTS)
    # Scale frequencies sublinearly so that a few common words don't dominate the decision boundary.
    damping = np.sqrt(np.maximum(toxic_freq + clean_freq, 1))
    insults = terms.take(insult_idx)
    insult_weights = (insult_weights / damping)[insult_idx]
    augmented, augmented_costs = _augment_insults(insults, insult_weights)
    toxic_costs = np.append(insult_weights, augmented_costs)

    # The empty string has no features. Labelling it clean keeps unseen words from scoring as toxic.
    clean_terms = pa.concat_arrays([terms.filter(clean_freq > 0), pa.array([""])])
    clean_costs = np.append((clean_freq / damping)[clean_freq > 0], toxic_costs.sum())
    negatives = hard_negatives = _top_positive_indices(
        clean_costs, _NEW_CLEAN_WORDS // 3
    )
    for passes_left in reversed(range(_TRAINING_PASSES)):
        machine = KernelMachine.fit(
            kernel,
            pa.concat_arrays(
                [insults[: landmarks // 2], clean_terms.take(hard_negatives)]
            )[:landmarks],
            pa.concat_arrays([clean_terms.take(negatives), insults, augmented]),
            np.repeat([-1, 1], [len(negatives), len(toxic_costs)]),
            cost * np.append(clean_costs[negatives], toxic_costs),
        )
        if passes_left:
            margins = machine.margins(clean_terms, _baseline_margin(machine))
            mined = _top_positive_indices(
                margins - _baseline_margin(machine), _NEW_CLEAN_WORDS
            )
            negatives = np.union1d(negatives, mined)
            hard_negatives = list(
                dict.fromkeys([*mined[: landmarks // 4], *hard_negatives])
            )
    return machine


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_chars: int = 10_000,
) -> DataFrame:
    """Sample up to ``max_examples`` (text, toxic) rows, reserving a quarter for toxic documents.

    ``labels`` has the columns ``doc_id`` and ``toxic``. Null ids and labels are dropped, and an id
    with conflicting labels is treated as toxic. Ids are sampled by hash. Texts longer than
    ``max_chars`` are excluded because their label is a weak signal for any single sentence; this
    also bounds the size of the sample.
    """
    check_between(4, max_examples=max_examples)
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    toxic_df = doc_labels.where("toxic").orderBy(*sort_keys).limit(max_examples // 4)
    clean_df = (
        doc_labels.where("NOT toxic")
        .orderBy(*sort_keys)
        .limit(max_examples - max_examples // 4)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic_df.union(clean_df)), "doc_id"
    )
    short_texts = texts.where(F.length("text") <= max_chars)
    examples = short_texts.select(text_of().alias("text"), "toxic").distinct()
    return examples.orderBy(F.xxhash64("text"), "toxic").limit(max_examples)


def _fit_pooling(machine: KernelMachine, sentences: _Sentences) -> ToxicityModel:
    """Select the smallest pooling weight whose training error is close to the minimum."""
    terms = sentences.terms
    text_offsets = arrays.find_run_offsets(sentences.texts)
    margins = machine.margins(terms.vocabulary, _baseline_margin(machine))[terms.codes]
    top_two = _top_two_margins(
        margins, terms.offsets[text_offsets], _baseline_margin(machine)
    )
    models = [ToxicityModel(machine, weight) for weight in _POOLING_WEIGHTS]
    errors = np.array(
        [
            np.sum((m.pool(*top_two) >= 0) != sentences.toxic[text_offsets[:-1]])
            for m in models
        ]
    )
    return models[np.argmax(errors <= errors.min() + np.sqrt(errors.min() + 1))]


def fit_toxicity(
    examples: DataFrame,
    max_examples: int = 8000,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    landmarks: int = 512,
    cost: float = 2.0,
) -> ToxicityModel:
    """Train on up to ``max_examples`` (text, toxic) rows of sentences or short documents.

    Rows with a null text or label are dropped. If either class has no words, the model classifies
    every text as clean. ``cost`` is the SVM penalty for margin violations.
    """
    check_between(2, max_examples=max_examples, landmarks=landmarks)
    train_df = examples.dropna(subset=["text", "toxic"])
    train_df = train_df.select(text_of().alias("text"), F.col("toxic").cast("boolean"))
    table = train_df.orderBy(F.xxhash64("text"), "toxic").limit(max_examples).toArrow()
    if not len(table):
        return ToxicityModel(KernelMachine.constant(kernel, -1.0))
    sentences = _Sentences.of(table)
    return _fit_pooling(_train(sentences, kernel, landmarks, cost), sentences)


def _term_margins(machine: KernelMachine, terms: pa.Array) -> pa.Array:
    return pa.array(machine.margins(terms, _baseline_margin(machine)))


def _score_texts(
    model: ToxicityModel, term_margins: WordCache, texts: pa.Array
) -> list:
    terms = _extract_terms(Words.split(texts))
    margins = term_margins(terms.vocabulary).to_numpy()[terms.codes]
    pooled = model.pool(
        *_top_two_margins(margins, terms.offsets, _baseline_margin(model.machine))
    )
    return [THRESHOLD / (THRESHOLD + (1 - THRESHOLD) * np.exp(-_SLOPE * pooled))]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the text. Null, empty and letter-free texts get the lowest score.
    """
    score_fn = partial(
        _score_texts, model, WordCache(partial(_term_margins, model.machine))
    )
    scored_df = add_computed_columns(docs, score_fn, "score double")
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
