"""Per-field and per-section token counts, based on tokenising the whole document.

Encoding sections separately produces different tokens than the model sees, and counts that do not
sum to the total. Instead, each document is encoded once, each token is mapped to its character
span, and token spans are joined to section spans on overlap. A document's tokens and sections are
in the same row, so the interval join is a binary search within the task and needs no shuffle.

``rule`` controls how a token that crosses a section boundary is attributed:

* ``first``, ``last``: to the section containing its first or last character, respectively.
* ``majority``: to the section containing its middle character (the earlier one if there are two),
  so a section covering more than half of the token always gets it.
* ``proportional``: to each section in proportion to its share of the token's characters.

Sections may nest, overlap or leave gaps; each is counted independently. If they partition the text,
their counts sum to the document total under every rule. Offsets are in code points, end-exclusive.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.blocks import add_computed_columns, split_into_blocks, text_of
from tillroll.llm.bpe import REPLAY_BYTES, BytePairCodec

SENTENCE_END_PATTERN = r"[.!?]\s+|\n\s*"
LINE_END_PATTERN = r"\n"

# Fraction of a crossing token counted before a boundary, given its character count on each side.
ATTRIBUTION_RULES = {
    "first": lambda before, after: 1.0,
    "last": lambda before, after: 0.0,
    "majority": lambda before, after: before >= after,
    "proportional": lambda before, after: before / (before + after),
}

_SECTION_FIELDS = "name: string, start: long, end: long"
_FIELDS = f"n_tokens long, sections array<struct<{_SECTION_FIELDS}, tokens: double, crossing: int>>"
_OFFSET_MAPPING_BYTES = 2**19


def _token_spans(
    codec: BytePairCodec, texts: pa.Array, ids: np.ndarray
) -> list[np.ndarray]:
    """Return token start and end offsets in the concatenated texts, plus a trailing sentinel.

    A token containing only part of a multi-byte character spans that whole character.
    """
    data, _ = arrays.from_binary(texts)
    cumulative_chars = np.cumsum(np.append((data & 0xC0) != 0x80, True))
    byte_offsets = arrays.lengths_to_offsets(np.append(codec.token_lengths[ids], 1))
    return [
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    ]


def _count_section_tokens(
    codec: BytePairCodec,
    rule: str,
    texts: pa.Array,
    tokens: pa.ListArray,
    sections: pa.ListArray,
) -> pa.ListArray:
    starts, ends = _token_spans(codec, texts, tokens.flatten().to_numpy())
    offsets = arrays.lengths_to_offsets(
        pc.list_value_length(sections).fill_null(0).to_numpy()
    )
    text_ids = arrays.get_parent_indices(offsets)
    text_starts = arrays.lengths_to_offsets(pc.utf8_length(texts))
    base = text_starts[text_ids]
    limit = text_starts[text_ids + 1]
    names, *bounds = sections.flatten().flatten()
    low, high = (
        base + np.clip(bound.fill_null(0).to_numpy(), 0, limit - base)
        for bound in bounds
    )
    high = np.where(bounds[0].is_valid(), np.maximum(low, high), low)

    def count_before(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count before each position and the crossing token's index (or -1)."""
        token_idx = np.searchsorted(ends, positions, "right")
        crosses = starts[token_idx] < positions
        share = ATTRIBUTION_RULES[rule](
            positions - starts[token_idx], ends[token_idx] - positions
        )
        return token_idx + crosses * share, np.where(crosses, token_idx, -1)

    (low_count, low_token), (high_count, high_token) = count_before(low), count_before(
        high
    )
    crossing = np.sum(
        [low_token >= 0, (high_token >= 0) & (high_token != low_token)], 0
    ) * (high > low)
    columns = [
        names,
        *bounds,
        pa.array(high_count - low_count, pa.float64()),
        pa.array(crossing),
    ]
    fields = ["name", "start", "end", "tokens", "crossing"]
    return arrays.to_list_array(pa.StructArray.from_arrays(columns, fields), offsets)


def _count_spans(
    codec: BytePairCodec, rule: str, texts: pa.Array, sections: pa.ListArray
) -> list:
    tokens = codec.encode(texts)
    blocks = split_into_blocks([texts, tokens, sections], _OFFSET_MAPPING_BYTES)
    counts = pa.concat_arrays(
        [_count_section_tokens(codec, rule, *block) for block in blocks]
    )
    return [pc.list_value_length(tokens), counts]


def _count_sections(
    codec: BytePairCodec, rule: str, ending: regex.Pattern, texts: pa.Array
) -> list:
    bounds_per_text = [
        sorted({0, len(text), *(match.end() for match in ending.finditer(text))})
        for text in texts.to_pylist()
    ]
    offsets = arrays.lengths_to_offsets([len(bounds) - 1 for bounds in bounds_per_text])
    names = pa.array(arrays.concat_ranges(1, np.diff(offsets))).cast(pa.string())
    starts = pa.array(
        [bound for bounds in bounds_per_text for bound in bounds[:-1]], pa.int64()
    )
    ends = pa.array(
        [bound for bounds in bounds_per_text for bound in bounds[1:]], pa.int64()
    )
    sections = pa.StructArray.from_arrays(
        [names, starts, ends], ["name", "start", "end"]
    )
    return _count_spans(codec, rule, texts, arrays.to_list_array(sections, offsets))


def _validate_rule(rule: str) -> str:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(
            f"rule must be one of {', '.join(ATTRIBUTION_RULES)}, not {rule}"
        )
    return rule


def count_by_span(
    docs: DataFrame,
    codec: BytePairCodec,
    spans: Column,
    rule: str = "majority",
    text: Column | None = None,
) -> DataFrame:
    """Add ``n_tokens`` and ``sections``, which extends each span with ``tokens`` and ``crossing``.

    ``spans`` is an array of (name, start, end). ``crossing`` is the number of tokens that cross the
    span's boundaries. Only the part of a span inside the text is counted; reversed spans and spans
    with a null bound count zero. Null text is treated as empty, and a null array has no sections.
    """
    inputs = [
        text_of() if text is None else text,
        spans.cast(f"array<struct<{_SECTION_FIELDS}>>"),
    ]
    compute = partial(_count_spans, codec, _validate_rule(rule))
    return add_computed_columns(docs, compute, _FIELDS, inputs, REPLAY_BYTES)


def count_by_section(
    docs: DataFrame,
    codec: BytePairCodec,
    ending: str = SENTENCE_END_PATTERN,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens like ``count_by_span``, splitting after each match of the regex ``ending``.

    Sections partition the text and are named by 1-based index. Null or empty text has no sections.
    """
    compute = partial(
        _count_sections, codec, _validate_rule(rule), regex.compile(ending)
    )
    return add_computed_columns(docs, compute, _FIELDS, block_size=REPLAY_BYTES)


def count_by_field(
    df: DataFrame,
    codec: BytePairCodec,
    fields: Sequence[str],
    separator: str = "\n\n",
    rule: str = "majority",
) -> DataFrame:
    """Concatenate text columns with ``separator`` and apply ``count_by_span``, one span per column.

    Null fields are treated as empty. Separators are not part of any field's span.
    """
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(text_of(field))
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(text_of, fields))
    return count_by_span(df, codec, F.array(*spans), rule, text)
