"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words of a UTF-8 text.

    Words are split at ASCII white space and A-Z count as lower case. A text
    of fewer words is one run; a null text or one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = len(words) - width + 1
    out = np.full(runs, np.uint64(width))
    for shift in range(width):
        out = out * _STEP + hashes[shift : shift + runs]
        out ^= out >> np.uint64(32)
    return np.unique(out * _MIX)
