"""Detect private keys and signed tokens by structure. Public keys are not treated as secrets."""

import base64
import binascii
import json
import re

INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
DER_CONSTRUCTED_BIT = 0x20
MAX_DEPTH = 16

# The tags inside the outer sequence of each private key encoding (RFC 8017, 5958, 5915, 7292).
DER_LAYOUTS = {
    "rsa_private_key": re.compile(rb"\x02{9}\x30?"),
    "dsa_private_key": re.compile(rb"\x02{6}"),
    "pkcs8_private_key": re.compile(rb"\x02\x30\x04\xa0?\x81?"),
    "ec_private_key": re.compile(rb"\x02\x04\xa0?\xa1?"),
    "pkcs12_store": re.compile(rb"\x02\x30\x30?"),
}
# OID prefixes of the password-based encryption schemes in PKCS #5 and PKCS #12.
PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid signature lengths in bytes for each JWT algorithm family (RFC 7518, 8037).
SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256K?": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    "[RP]S(256|384|512)": range(128, 2049),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key(data: bytes | memoryview) -> tuple[str, int] | None:
    """Return the type and byte length of the private key at the start of ``data``, or None."""
    is_openssh = data[: len(OPENSSH_MAGIC)] == OPENSSH_MAGIC
    try:
        return _detect_openssh_key(data) if is_openssh else _detect_der_key(data)
    except (IndexError, ValueError):
        return None


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Return whether the JWT parts decode and the signature length fits the header's algorithm."""
    try:
        algorithm = json.loads(decode_base64(header))["alg"]
    except (KeyError, RecursionError, TypeError, ValueError):
        return False
    return bool(decode_base64(payload)) and any(
        re.fullmatch(pattern, str(algorithm))
        and len(decode_base64(signature)) in lengths
        for pattern, lengths in SIGNATURE_BYTES.items()
    )


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    if data[0] != SEQUENCE:
        return None
    _, content, end = _parse_der_element(data, 0)
    fields = _parse_der_elements(content)
    tags = bytes(tag for tag, _ in fields)
    first_value = fields[0][1]
    if tags == bytes([SEQUENCE, OCTET_STRING]):
        tag, scheme_oid = _parse_der_elements(first_value)[0]
        is_encrypted = tag == OBJECT_ID and bytes(scheme_oid).startswith(
            PBE_OID_PREFIXES
        )
        return ("encrypted_private_key", end) if is_encrypted else None
    has_version = tags[0] == INTEGER and len(first_value) == 1 and first_value[0] <= 3
    key_types = (
        key_type for key_type, layout in DER_LAYOUTS.items() if layout.fullmatch(tags)
    )
    return next(((key_type, end) for key_type in key_types if has_version), None)


def _parse_der_elements(data: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse DER into (tag, content) pairs. Raise if lengths are inconsistent at any depth."""
    if depth > MAX_DEPTH:
        raise ValueError("nested deeper than any key")
    elements, offset = [], 0
    while offset < len(data):
        tag, content, offset = _parse_der_element(data, offset)
        if tag & DER_CONSTRUCTED_BIT:
            _parse_der_elements(content, depth + 1)
        elements.append((tag, content))
    return elements


def _parse_der_element(data: bytes, offset: int) -> tuple[int, bytes, int]:
    tag = data[offset]
    length = data[offset + 1]
    start = offset + 2
    if length >= 0x80:
        start += length - 0x80
        length = int.from_bytes(data[offset + 2 : start])
    return tag, _read_exact(data, start, length), start + length


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    def skip_string(offset: int) -> int:
        return (
            offset
            + 4
            + len(
                _read_exact(
                    data, offset + 4, int.from_bytes(_read_exact(data, offset, 4))
                )
            )
        )

    # Field order: cipher name, KDF name, KDF options, key count, public keys, private key section.
    offset = skip_string(skip_string(skip_string(len(OPENSSH_MAGIC))))
    n_keys, offset = int.from_bytes(_read_exact(data, offset, 4)), offset + 4
    for _ in range(n_keys + 1):
        offset = skip_string(offset)
    return ("openssh_private_key", offset) if n_keys else None


def _read_exact(data: bytes, start: int, length: int) -> bytes:
    if start + length > len(data):
        raise ValueError("a length reaches beyond its container")
    return data[start : start + length]
