"""Word shingles of whole texts as sorted 64-bit hashes, computed inside tasks.

Words are runs of anything but ASCII blanks, with A-Z in lower case. A text of at least WIDTH words
has one shingle for each WIDTH consecutive words; a shorter text is one shingle; a text without
words (or a null) has none.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5
BLOCK = 1 << 20  # bytes hashed at once; a longer text is cut at blanks
ODD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
BLANKS = b" \t\n\v\f\r"

IS_WORD = np.ones(256, np.int8)
IS_WORD[list(BLANKS)] = 0
_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS: list[np.ndarray] = []


def _word_hashes(raw: np.ndarray) -> np.ndarray:
    """Differences of one running polynomial hash, each moved back to the start of its word."""
    if not _POWERS or len(_POWERS[0]) <= len(raw):
        size = max(BLOCK // 8, 2 * len(raw))
        _POWERS[:] = [_powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)]
    edges = np.diff(IS_WORD[raw], prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    running = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * _POWERS[0][: len(raw)], out=running[1:])
    words = (running[ends] - running[starts]) * _POWERS[1][starts]
    words ^= words >> HALF
    return words * ODD


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the text, in order."""
    data = (text or "").encode("utf-8", "replace")
    if len(data) <= BLOCK:
        return _word_hashes(np.frombuffer(data, np.uint8))
    raw, parts, start = np.frombuffer(data, np.uint8), [], 0
    while start < len(raw):
        end = start + BLOCK
        while end < len(raw) and IS_WORD[raw[end]]:
            end += 1
        parts.append(_word_hashes(raw[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_set(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The distinct shingle hashes of a text with these word hashes, sorted."""
    n = len(words)
    if n == 0:
        return words
    width = min(width, n)
    mixed = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k : n - width + 1 + k]) * ODD
        mixed ^= mixed >> HALF
    return np.unique(mixed)
