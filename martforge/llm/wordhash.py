"""64-bit hashes of a text's words and word n-grams, computed with numpy over its bytes."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the polynomial hashes over bytes and over words, and their inverses modulo 2**64.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_SEGMENT = 1 << 20  # bytes hashed at a time; keeps the working memory of a very long text small

WHITE_SPACE = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))
"""Byte table that keeps words as they are between white space."""

LETTERS_AND_DIGITS = bytes(b if 48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
"""Byte table that also separates words at ASCII punctuation and control characters."""


class _Powers:
    """``base**i`` and ``base**-i`` modulo 2**64, extended when a longer run of bytes or words needs them."""

    def __init__(self, base: int):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = max(n, 1 << 16)
            for k, base in enumerate(self.bases):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                self.tables[k] = np.multiply.accumulate(factors)
        return self.tables


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_hashes(text: bytes, table: bytes) -> np.ndarray:
    """One hash for each word; ``table`` maps separators to a space and may fold other bytes."""
    text = text.translate(table)
    if len(text) <= _SEGMENT:
        return _segment_hashes(text)
    parts, start = [], 0
    while start < len(text):
        end = text.find(b" ", start + _SEGMENT)
        end = len(text) if end < 0 else end
        parts.append(_segment_hashes(text[start:end]))
        start = end
    return np.concatenate(parts)


def _segment_hashes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    inside = np.empty(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    np.not_equal(data, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _byte_powers.upto(len(data) + 1)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(data * powers[:len(data)], out=sums[1:])
    # The length tells words of one repeated zero byte apart.
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words, in order."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    powers, inverse = _word_powers.upto(len(words) + 1)
    sums = np.empty(len(words) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[n:] - sums[:count]) * inverse[:count])
