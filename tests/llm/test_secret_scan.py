"""Tests for pattern-based and structural secret detection. All keys and credentials are fake."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal
from tillroll.llm import jobs
from tillroll.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    scan_text,
    redact_secrets,
)


def random_bytes(size: int) -> bytes:
    return random.Random(size).randbytes(size)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def encode_length_prefixed(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_pem(label: str, data: bytes, headers: str = "") -> str:
    body = "\n".join(textwrap.wrap(b64(data), 64))
    return f"-----BEGIN {label}-----\n{headers}{body}\n-----END {label}-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def get_confirmed_secrets(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end in scan_text(text)
        if kind not in PATTERN_KINDS
    ]


ALGORITHM_IDENTIFIER = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    *(encode_der(2, random_bytes(size)) for size in range(60, 68)),
)
PKCS8_KEY = encode_der(
    0x30,
    encode_der(2, b"\0"),
    ALGORITHM_IDENTIFIER,
    encode_der(4, encode_der(4, random_bytes(32))),
)
PRIVATE_KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(size)) for size in range(20, 25)),
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": PKCS8_KEY,
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, random_bytes(9)), ALGORITHM_IDENTIFIER),
        encode_der(4, random_bytes(64)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
    "openpgp_key": b"\x94\x41\x04" + random_bytes(64) + b"\xcd\x06nobody",
}


@pytest.mark.parametrize("kind", PRIVATE_KEYS)
def test_confirms_only_intact_keys_in_every_encoding(kind):
    key = PRIVATE_KEYS[kind]
    pem = encode_pem("PRIVATE KEY", key)
    url_safe = base64.urlsafe_b64encode(key).decode().rstrip("=")
    for encoded in (
        b64(key),
        url_safe,
        key.hex().upper(),
        pem,
        pem.replace("\n", "\\n"),
    ):
        assert get_confirmed_secrets(f"see é {encoded}. Next")[0] == (kind, encoded)
    # These keys are intentionally corrupted.
    assert get_confirmed_secrets(b64(key + b"\x30")) == []
    for truncated in (key[:-1], key[1:]):
        assert (
            get_confirmed_secrets(
                f"{b64(truncated)} {encode_pem('PRIVATE KEY', truncated)}"
            )
            == []
        )


def test_jwt_algorithm_must_match_signature_length():
    for valid_jwt in (
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ):
        assert get_confirmed_secrets(f"Bearer {valid_jwt}.") == [
            ("signed_token", valid_jwt)
        ]
    invalid_headers = [
        {"alg": "HS512"},
        {"alg": "none"},
        {"alg": []},
        {"typ": "JWT"},
        ["alg"],
        7,
    ]
    assert (
        get_confirmed_secrets(
            " ".join(make_jwt(header, 32) for header in invalid_headers)
        )
        == []
    )


def test_detects_secrets_in_nested_encodings():
    payloads = [
        "password=correct-horse-battery",
        encode_pem("PRIVATE KEY", PKCS8_KEY),
        b64(RSA_KEY),
    ]
    for encoded in (
        b64(text.encode()) for text in [*payloads, payloads[0].encode().hex()]
    ):
        assert get_confirmed_secrets(f"data: {encoded}") == [
            ("encoded_secret", encoded)
        ]
    encrypted_pem = encode_pem(
        "RSA PRIVATE KEY",
        random_bytes(96),
        "Proc-Type: 4,ENCRYPTED\nDEK-Info: DES,00\n\n",
    )
    assert get_confirmed_secrets(encrypted_pem) == [("encrypted_key", encrypted_pem)]


def test_ignores_public_and_random_data():
    public_key = encode_der(0x30, ALGORITHM_IDENTIFIER, encode_der(3, random_bytes(33)))
    certificate = encode_der(
        0x30,
        encode_der(0x30, encode_der(2, b"\1"), public_key),
        ALGORITHM_IDENTIFIER,
        encode_der(3, random_bytes(65)),
    )
    texts = [
        encode_pem("PUBLIC KEY", public_key),
        encode_pem("CERTIFICATE", certificate),
        "a.b.c" * 20,
    ]
    texts += [
        b64(generate_text(30, 0).encode()),
        *(b64(random_bytes(size)) for size in range(18, 2000)),
    ]
    assert get_confirmed_secrets(" ".join(texts)) == []


def test_short_match_is_dropped_but_still_consumes_input():
    assert scan_text("token=token=abcde AKIA0123456789ABC 0123456789abcde") == []
    assert scan_text("secret: token = abcdefghijklm ſecret=abcdefghijklm") == []
    assert scan_text('😀API_KEY\' : "0123456789abcdef" AKIA0123456789ABCD') == [
        ("assign", 1, 29),
        ("hex", 13, 29),
        ("access", 31, 49),
    ]


def test_redaction_preserves_edge_case_rows_and_merges_overlaps(spark):
    long_text = generate_text(60_000, 6)
    secret_rows = [
        (8, f"a token=0123456789abcdef b {b64(RSA_KEY)} c"),
        (None, f"{long_text} AKIA0123456789ABCD"),
    ]
    docs_df = add_conflicting_columns(
        create_docs_df(spark, EDGE_CASE_ROWS + secret_rows), "secrets"
    )
    redacted_df = redact_secrets(docs_df, "*")
    assert redacted_df.columns == docs_df.columns
    expected = [*EDGE_CASE_ROWS, (8, "a * b * c"), (None, f"{long_text} *")]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    expected_kinds = [
        (8, ["assign", "hex", "rsa_key"]),
        (None, ["access"]),
        *((i, []) for i, _ in EDGE_CASE_ROWS),
    ]
    assert_rows_equal(
        find_secrets(docs_df).select("doc_id", "secrets.kind"), expected_kinds
    )
    assert redact_secrets(find_secrets(create_docs_df(spark, []))).collect() == []


def test_secret_findings_job_matches_regex_reference(spark, sample_dir):
    keyword_pattern = "(?i)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    patterns = [
        (assignment_pattern, 2, 12),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]

    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = [
            [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= min_len]
            for pattern, group, min_len in patterns
        ]
        findings = sorted(
            (start, kind, end)
            for kind, kind_spans in enumerate(spans)
            for start, end in kind_spans
        )
        serialized = ",".join(
            f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in findings
        )
        return (
            doc_id,
            *map(len, spans),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = [
        build_expected_row(*row)
        for row in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(jobs.secret_findings(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "setting",
    ["https://example.org/reset/{}", "example.org/{}/confirm?a=1", "pat_{}", "See {}."],
)
def test_detects_jwt_in_url_path_or_after_prefix(setting):
    for token in (make_jwt({"alg": "HS256"}, 32), make_jwt({"alg": "RS256"}, 256)):
        assert get_confirmed_secrets(setting.format(token)) == [("signed_token", token)]
    assert get_confirmed_secrets(setting.format(make_jwt({"alg": "HS256"}, 40))) == []


@pytest.mark.parametrize("encoding", [b64, bytes.hex])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n    "])
def test_detects_key_regardless_of_line_wrapping(encoding, line_end):
    for width in range(40, 130):
        key, random_data = (
            line_end.join(textwrap.wrap(encoding(data), width))
            for data in (RSA_KEY, random_bytes(500))
        )
        assert get_confirmed_secrets(f"key: |{line_end}{key}{line_end}next: 1") == [
            ("rsa_key", key)
        ]
        assert (
            get_confirmed_secrets(f"image: |{line_end}{random_data}{line_end}next: 1")
            == []
        )


@pytest.mark.parametrize(
    "layout", ["# {}", "// {}", "> > {}", '    "{}\\n" +', "'{}',"]
)
def test_detects_pem_key_in_comments_quotes_and_string_literals(layout):
    for kind, key in PRIVATE_KEYS.items():
        text = "\n".join(
            map(layout.format, encode_pem("PRIVATE KEY", key).splitlines())
        )
        assert kind in [
            detected_kind
            for detected_kind, secret in get_confirmed_secrets(text)
            if secret.startswith("-----BEGIN")
        ]


def test_detects_pem_key_with_escaped_slashes():
    text = json.dumps(encode_pem("RSA PRIVATE KEY", RSA_KEY)).replace("/", "\\/")
    assert get_confirmed_secrets(text) == [("rsa_key", text[1:-1])]


@pytest.mark.parametrize("unit", ["eyJ", "eyJ.", "A" * 40 + "\n", "A" * 40 + "=\n"])
def test_large_near_miss_input_has_no_confirmed_secrets(unit):
    assert get_confirmed_secrets(unit * (2**20 // len(unit))) == []
