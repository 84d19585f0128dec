"""Checksum and format validators that distinguish real credential tokens from false positives."""

import base64
import hashlib
import json
import string
import zlib
from functools import reduce

# Encoding alphabets, ordered by digit value, and the Bech32 generator coefficients (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def has_crc32_suffix(token: str) -> bool:
    """Check whether the last six characters are the Base62-encoded CRC-32 of the rest, excluding the prefix."""
    body = token.partition("_")[2]
    return _decode_base_n(body[-6:], BASE62) == zlib.crc32(body[:-6].encode())


def has_base58_checksum(token: str) -> bool:
    """Check whether the last four decoded bytes match the start of the payload's double SHA-256 (Base58Check)."""
    value = _decode_base_n(token, BASE58)
    raw = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def has_bech32_checksum(token: str) -> bool:
    """Check whether the token has a valid Bech32 checksum."""
    prefix, _, data = token.lower().rpartition("1")
    symbols = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]
    remainder = 1
    for symbol in symbols:
        overflow, remainder = divmod(remainder << 5 | symbol, 2**30)
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def is_web_token(token: str) -> bool:
    """Check whether the token is structured as a JWT: three segments, with a JSON header containing ``alg``."""
    header, *rest = token.split(".")
    try:
        return len(rest) == 2 and "alg" in json.loads(
            base64.urlsafe_b64decode(header + "==")
        )
    except (ValueError, RecursionError):
        return False
