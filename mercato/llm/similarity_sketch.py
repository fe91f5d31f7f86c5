"""Fast similarity sketches of sets: a MinHash whose bins all fill.

Each round throws every element into one hashed bin and keeps the smallest
value per bin; values of a later round are larger than all of an earlier one.
After `bins` rounds, round `bins + j` throws every element into bin j, so
every bin fills for any non-empty set. Two sets agree in a bin with a
probability equal to their Jaccard similarity, and the share of agreeing bins
concentrates around it as for independent hashes.
"""

from __future__ import annotations

import numpy as np

from mercato.llm.words import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_STEP_VALUES = 1024


def sketch(elements: np.ndarray, bins: int) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit fingerprints."""
    lowest = np.full(bins, _EMPTY, dtype=np.uint64)
    first = 0
    while first < 2 * bins and (lowest == _EMPTY).any():
        rounds = np.arange(first, min(2 * bins, first + max(1, _STEP_VALUES // len(elements))), dtype=np.uint64)
        hashes = mix(elements[None, :] ^ mix(rounds + np.uint64(1))[:, None])
        places = (hashes >> np.uint64(32)) % np.uint64(bins)
        places = np.where((rounds >= bins)[:, None], (rounds % np.uint64(bins))[:, None], places)
        np.minimum.at(lowest, places.ravel().astype(np.intp), ((rounds << np.uint64(32))[:, None] | (hashes & _LOW)).ravel())
        first += len(rounds)
    return lowest


def band_keys(lowest: np.ndarray, bands: int) -> np.ndarray:
    """One fingerprint per band of neighbouring bins."""
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in lowest.reshape(bands, -1).T:
        total = mix(total ^ column)
    return total
