"""Words and word shingles of UTF-8 texts as NumPy hashes, for steps that run in Python tasks."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

# ASCII letters folded, letters, digits and all non-ASCII bytes kept, the rest a space.
_ALNUM = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
               for b in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, A-Z folded to a-z."""
    return text.translate(_ALNUM).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs between ASCII white space, A-Z folded to a-z."""
    return text.lower().split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(words: list[bytes]) -> np.ndarray:
    values = np.empty(len(words), dtype=object)
    values[:] = words
    return hash_array(values, categorize=False)


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words; fewer words, but not none, are one run."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    runs = np.zeros(len(hashes) - size + 1, dtype=np.uint64)
    for i in range(size):
        runs = (runs + hashes[i:len(hashes) - size + 1 + i]) * _STEP
        runs ^= runs >> np.uint64(32)
    return mixed(runs)
