"""HyperMinHash sketches: compressed minimum hashes, their bands, and a corrected similarity estimate.

A register keeps, of the least of all permuted shingle hashes, only the position of its leading one
(that is, its leading-zero count) and the MANTISSA_BITS bits behind it.
"""

from __future__ import annotations

import numpy as np

ROWS, BANDS = 6, 80
REGISTERS = ROWS * BANDS
MANTISSA_BITS = 10
_ODDS = np.random.default_rng(20240229).integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_MIX = np.random.default_rng(20240301).integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 2048


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty shingle set, one 16-bit register for each permutation."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), _CHUNK):
        part = short[start : start + _CHUNK]
        np.minimum(least, (_ODDS[:, None] * part[None, :]).min(axis=1), out=least)
    # A float keeps an integer as its leading position and the bits behind it.
    as_float = (least | np.uint32(1)).astype(np.float32).view(np.uint32)
    return ((as_float >> np.uint32(23 - MANTISSA_BITS)) - np.uint32(127 << MANTISSA_BITS)).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each band of ROWS registers; the band's number is part of the key."""
    bands = sketch.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(ROWS):
        keys = (keys ^ bands[:, k]) * _MIX[k]
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def estimate(one: np.ndarray, others: np.ndarray, n_one: int, n_others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to others, without the matches that compression makes by chance.

    Two different minima fall into one register with a probability of about the summed squares of the
    register's odds: at equal set sizes, 2^-MANTISSA_BITS times a third.
    """
    same = (others == one).mean(axis=1)
    ratio = np.minimum(n_one, n_others) / np.maximum(n_one, n_others)
    chance = ratio * 2.0**-MANTISSA_BITS / 3
    return np.clip((same - chance) / (1 - chance), 0, 1)
