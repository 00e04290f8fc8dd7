"""Detect and redact secrets by pattern matching and by decoding base64 or hex candidates.

Three patterns are always reported: an assignment to a name like ``password``, a cloud access key,
and a long hexadecimal number. Other base64 or hex strings are reported only if they decode to a
private key, a signed token, or text that itself contains a secret. High entropy alone is not
enough, so images, base64 checksums, certificates and public keys are ignored.

Candidates are detected even when line-wrapped, commented out, quoted in an email or source code,
or embedded in a URL.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import add_computed_columns, make_temp_column_name
from tillroll.llm.key_formats import (
    decode_base64,
    is_signed_token,
    detect_private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")

# Each kind maps to (regex, capture group to check, minimum length of that group).
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]{16,}"), 0, 16),
}

# One or more dot-separated runs of base64 or hex.
_ENCODED_RUN_PATTERN = re.compile(r"[A-Za-z0-9+/_.-]{24,}={0,2}")
# Full lines of base64 or hex, plus the next line's run: either the remainder or an unrelated word.
_WRAPPED_BASE64_PATTERN = re.compile(
    r"([A-Za-z0-9+/]{40,}+(?:\r?\n[ \t]*+[A-Za-z0-9+/]{40,}+)*+={0,2})"
    r"(?:\r?\n[ \t]*+[A-Za-z0-9+/=]++)?"
)
_HEX_PATTERN = re.compile(r"(?:0x)?((?:[0-9A-Fa-f]{2})+)")
# An ASCII-armoured BEGIN/END block. Its newlines may be escaped as \n inside a string literal.
_ARMOUR_BLOCK_PATTERN = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_ARMOUR_LINE_END_PATTERN = re.compile(r"\\[rn]|[\r\n]")
_ARMOUR_RUN_PATTERN = re.compile(r"[A-Za-z0-9+/=]+")
# Base64 prefix of a JWT header, which starts with a brace, a quote and a letter.
_JWT_HEADER_PREFIX = "eyJ"
_MAX_DECODE_DEPTH = 3
_FINDINGS_FIELD = "secrets array<struct<kind: string, start: long, end: long>>"


class Finding(NamedTuple):
    """A detected secret spanning ``[start, end)``, in code points."""

    kind: str
    start: int
    end: int


def _scan_patterns(text: str) -> Iterator[Finding]:
    for kind, (pattern, group, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= min_length:
                yield Finding(kind, *match.span())


def _classify_decoded_bytes(data: bytes, max_depth: int) -> str | None:
    """Classify bytes as a private key or as text containing a secret other than bare hex."""
    if kind := detect_private_key_kind(data):
        return kind
    if max_depth > 1 and data.isascii():
        if any(
            finding.kind != "hex" for finding in scan_text(data.decode(), max_depth - 1)
        ):
            return "encoded_secret"
    return None


def _scan_armoured_blocks(text: str, max_depth: int) -> Iterator[Finding]:
    for block in _ARMOUR_BLOCK_PATTERN.finditer(text):
        lines = [
            line for line in _ARMOUR_LINE_END_PATTERN.split(block[2]) if ":" not in line
        ]
        runs = _ARMOUR_RUN_PATTERN.findall(" ".join(lines).replace("\\/", "/"))
        # Skip bare + and / (string concatenation or comment markers) and checksums (leading =).
        data = decode_base64(
            "".join(run for run in runs if run.strip("+/") and run[0] != "=")
        )
        # An encrypted PEM key is ciphertext, so only headers and block alignment can be checked.
        is_encrypted = (
            "PRIVATE KEY" in block[1] and "DEK-Info:" in block[2] and len(data) % 8 == 0
        )
        if kind := (
            "encrypted_key"
            if is_encrypted and data
            else _classify_decoded_bytes(data, max_depth)
        ):
            yield Finding(kind, *block.span())


def _decode_hex_or_base64(encoded: str) -> bytes:
    hex_match = _HEX_PATTERN.fullmatch(encoded)
    return bytes.fromhex(hex_match[1]) if hex_match else decode_base64(encoded)


def _find_signed_token(
    start: int, header: str, payload: str, signature: str
) -> Finding | None:
    """Find a signed token in three segments, allowing for a prefix or a surrounding URL path."""
    prefix_len = max(header.find(_JWT_HEADER_PREFIX, header.rfind("/") + 1), 0)
    for offset, sig in dict.fromkeys(
        [(prefix_len, signature.partition("/")[0]), (0, signature)]
    ):
        token = header[offset:], payload, sig
        if _ENCODED_RUN_PATTERN.match(sig) and is_signed_token(*token):
            return Finding(
                "signed_token", start + offset, start + offset + len(".".join(token))
            )
    return None


def _scan_dotted_runs(match: re.Match, max_depth: int) -> Iterator[Finding]:
    runs, start = match[0].split("."), match.start()
    for index, run in enumerate(runs):
        segments = runs[index : index + 3]
        if len(segments) == 3 and (token := _find_signed_token(start, *segments)):
            yield token
        elif _ENCODED_RUN_PATTERN.match(run) and (
            kind := _classify_decoded_bytes(_decode_hex_or_base64(run), max_depth)
        ):
            yield Finding(kind, start, start + len(run))
        start += len(run) + 1


def _scan_wrapped_lines(block: re.Match, max_depth: int) -> Finding | None:
    for lines in dict.fromkeys([block[0], block[1]]):
        if "\n" in lines and (
            kind := _classify_decoded_bytes(
                _decode_hex_or_base64("".join(lines.split())), max_depth
            )
        ):
            return Finding(kind, block.start(), block.start() + len(lines))
    return None


def _scan_encoded_runs(text: str, max_depth: int) -> Iterator[Finding]:
    """Scan each line-wrapped block once, falling back to individual lines if nothing is found."""
    scanned_end = confirmed_end = 0
    for match in _ENCODED_RUN_PATTERN.finditer(text):
        if match.start() >= scanned_end and (
            block := _WRAPPED_BASE64_PATTERN.match(text, match.start())
        ):
            scanned_end = block.end(1)
            if finding := _scan_wrapped_lines(block, max_depth):
                confirmed_end = finding.end
                yield finding
        if match.start() >= confirmed_end:
            yield from _scan_dotted_runs(match, max_depth)


def scan_text(text: str, max_depth: int = _MAX_DECODE_DEPTH) -> list[Finding]:
    """Return the findings in ``text`` sorted by start, with ``PATTERN_KINDS`` first on ties."""
    findings = [
        *_scan_patterns(text),
        *_scan_armoured_blocks(text, max_depth),
        *_scan_encoded_runs(text, max_depth),
    ]
    return sorted(findings, key=lambda finding: finding.start)


def _scan_texts(texts: pa.Array) -> list:
    return [[scan_text(text) for text in texts.to_pylist()]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) sorted by start.

    The kinds are ``PATTERN_KINDS``, ``signed_token``, ``encoded_secret`` and the key formats. A
    pattern's span covers the full match. Findings of different kinds may overlap. Null or empty
    text produces an empty array.
    """
    return add_computed_columns(docs, _scan_texts, _FINDINGS_FIELD)


def format_findings(secrets: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(entries, ",")


def _redact_text(text: str, placeholder: str) -> str | None:
    parts, cursor = [], 0
    for _, start, end in scan_text(text):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:] if parts else None


def _redact_texts(placeholder: str, texts: pa.Array) -> list:
    return [[_redact_text(text, placeholder) for text in texts.to_pylist()]]


def redact_secrets(docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``text`` with ``placeholder``.

    No rows are dropped. Null text and text without secrets are left unchanged.
    """
    redacted_col = make_temp_column_name()
    redacted = add_computed_columns(
        docs, partial(_redact_texts, placeholder), f"{redacted_col} string"
    )
    return redacted.withColumn("text", F.coalesce(redacted_col, "text")).drop(
        redacted_col
    )
