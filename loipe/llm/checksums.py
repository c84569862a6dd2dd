"""Checksum validation for published credential formats that embed a checksum."""

from __future__ import annotations

import hashlib
import string
import zlib
from functools import reduce

# The alphabet of each encoding, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def has_valid_crc32(token: str) -> bool:
    """Check that the last six base-62 digits of `prefix_body` are the remaining body's CRC-32."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_valid_base58_checksum(key: str) -> bool:
    """Check that the last four decoded bytes are the first four of the payload's double SHA-256."""
    number = _decode_base_n(key, BASE58)
    data = number.to_bytes((number.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def has_valid_bech32_checksum(key: str) -> bool:
    """Check the Bech32 checksum of a key of the form `<human-readable part>1<data>`."""
    hrp, _, data = key.lower().rpartition("1")
    return bech32_polymod(hrp, data) == 1


def bech32_polymod(hrp: str, data: str) -> int:
    """Compute the Bech32 polynomial remainder of a lower-case human-readable part and its data."""
    hrp_bytes = hrp.encode()
    values = [
        *(c >> 5 for c in hrp_bytes),
        0,
        *(c & 31 for c in hrp_bytes),
        *map(BECH32.index, data),
    ]
    checksum = 1
    for value in values:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (top_bits >> bit & 1)
    return checksum


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )
