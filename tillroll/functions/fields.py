"""Parsing and normalization of manually entered and point-of-sale text fields.

The parsers return null for invalid input. Spark's built-in casts are too lenient for this: they
accept tabs, "NaN", "1d" and hexadecimal floats.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.money import is_finite

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ASCII = "".join(map(chr, range(ord("!"), ord("~") + 1)))
_FULL_WIDTH = "".join(map(chr, range(ord("！"), ord("～") + 1)))


def fold_code(code: Column) -> Column:
    """Normalize a code: remove whitespace, map full-width characters to ASCII and uppercase it."""
    return F.upper(
        F.translate(F.regexp_replace(code, r"[\s\p{Z}]", ""), _FULL_WIDTH, _ASCII)
    )


def parse_text(text: Column) -> Column:
    """Return ``text`` unchanged, or null if it is empty."""
    return F.when(text != "", text)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return F.when(is_finite(number) & text.rlike(_DECIMAL_PATTERN), number)
