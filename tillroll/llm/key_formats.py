"""Detect private keys and signed tokens by validating their structure.

Each check parses every length field of its format. Random data, public keys and certificates are
rejected.
"""

import base64
import json
import re

# DER tags used in key formats, mapped to the one-letter codes in the shape patterns below.
_DER_TAG_CODES = {0x02: "i", 0x03: "b", 0x04: "o", 0x05: "n", 0x06: "d"}
_DER_CONSTRUCTED = 0x20
_DER_MAX_DEPTH = 8
# Shape patterns for private keys in PKCS #1, OpenSSL's DSA format, SEC 1 and PKCS #8.
_DER_SHAPES = {
    "rsa_key": r"\(i{9}(\(.*\))?\)",
    "dsa_key": r"\(i{6}\)",
    "ec_key": r"\(io\(.*\)\)",
    "pkcs8_key": r"\(i\(d.*\)o.*\)",
    "encrypted_key": r"\(\(d\(.*\)\)o\)",
}

_OPENSSH_MAGIC = b"openssh-key-v1\0"
_OPENPGP_SECRET_KEY = 5

# Minimum and maximum signature size in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    "HS256": (32, 32),
    "HS384": (48, 48),
    "HS512": (64, 64),
    "ES256": (64, 64),
    "ES384": (96, 96),
    "ES512": (132, 132),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": (128, 1024)
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes for invalid input."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


class _ByteReader:
    """Sequential byte reader that raises ``ValueError`` on a read past the end of the buffer."""

    def __init__(self, data: bytes | memoryview):
        self.rest = memoryview(data)

    def take(self, size: int) -> memoryview:
        if size > len(self.rest):
            raise ValueError("a length reaches beyond its container")
        chunk, self.rest = self.rest[:size], self.rest[size:]
        return chunk

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size))


def _parse_der_shape(reader: _ByteReader, depth: int = 0) -> str:
    """Parse all remaining bytes into DER tag codes, with constructed elements in parentheses."""
    if depth > _DER_MAX_DEPTH:
        raise ValueError("no key is nested so deeply")
    shape = []
    while reader.rest:
        tag, length = reader.number(1), reader.number(1)
        content = reader.take(reader.number(length - 0x80) if length > 0x80 else length)
        if tag & _DER_CONSTRUCTED:
            shape.append(f"({_parse_der_shape(_ByteReader(content), depth + 1)})")
        else:
            shape.append(_DER_TAG_CODES.get(tag, "x"))
    return "".join(shape)


def _detect_der_kind(reader: _ByteReader) -> str | None:
    shape = _parse_der_shape(reader)
    return next(
        (kind for kind, regex in _DER_SHAPES.items() if re.fullmatch(regex, shape)),
        None,
    )


def _detect_openssh_kind(reader: _ByteReader) -> str | None:
    if reader.take(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        return None
    for _ in ("cipher", "key derivation", "its options"):
        reader.take(reader.number(4))
    public_keys = [reader.take(reader.number(4)) for _ in range(reader.number(4))]
    private_section = reader.take(reader.number(4))
    # Authenticated ciphers append a 16-byte tag to the padded private section.
    has_valid_length = len(private_section) % 8 == 0 and len(reader.rest) in (0, 16)
    return (
        "openssh_key" if public_keys and private_section and has_valid_length else None
    )


def _read_openpgp_packet(reader: _ByteReader) -> tuple[int, memoryview]:
    header = reader.number(1)
    if header < 0x80:
        raise ValueError("not a packet")
    if header < 0xC0:
        return header >> 2 & 0x0F, reader.take(reader.number(1 << (header & 3)))
    length = reader.number(1)
    if length == 255:
        length = reader.number(4)
    elif length >= 192:
        length = (length - 192 << 8) + reader.number(1) + 192
    return header & 0x3F, reader.take(length)


def _detect_openpgp_kind(reader: _ByteReader) -> str | None:
    packets = []
    while reader.rest:
        packets.append(_read_openpgp_packet(reader))
    (tag, body), *other_packets = packets
    is_secret_key = (
        tag == _OPENPGP_SECRET_KEY and len(body) > 32 and body[0] in (4, 5, 6)
    )
    return "openpgp_key" if is_secret_key and other_packets else None


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the private key format of ``data``, or None if it is not a private key."""
    for detector in (_detect_openssh_kind, _detect_der_kind, _detect_openpgp_kind):
        try:
            if kind := detector(_ByteReader(data)):
                return kind
        except ValueError:
            continue
    return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that a JSON Web Signature has a payload and a valid signature size for its ``alg``."""
    try:
        min_bytes, max_bytes = _SIGNATURE_BYTES[
            json.loads(decode_base64(header))["alg"]
        ]
    except (ValueError, LookupError, TypeError, RecursionError):
        return False
    return (
        bool(decode_base64(payload))
        and min_bytes <= len(decode_base64(signature)) <= max_bytes
    )
