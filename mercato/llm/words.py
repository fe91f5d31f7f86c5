"""Words, word shingles and their 64-bit fingerprints for single texts.

The functions work on the UTF-8 bytes of one text with numpy and run inside
Spark tasks. A word is a run of bytes other than space and the ASCII controls
9 to 13; A-Z count as a-z. Two different words, or shingles, share a
fingerprint with a probability of about 2**-64.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _sized_powers(base: int, size: int) -> np.ndarray:
    return _powers(base, max(1 << 16, 1 << (size - 1).bit_length()))[:size]


def rolling_sums(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which `span_hashes` reads the hash of any span."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _sized_powers(_INVERSE, len(codes)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal contents give equal hashes
    wherever they stand."""
    return mix((sums[ends] - sums[starts]) * _sized_powers(_BASE, len(sums))[starts])


def byte_sums(data: bytes) -> np.ndarray:
    """`rolling_sums` over the bytes as they are."""
    return rolling_sums(_BYTE_CODES[np.frombuffer(data, dtype=np.uint8)])


def _block_words(data: np.ndarray, in_word: np.ndarray = ~_IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words in `data` and where each starts. `in_word`
    says which byte values belong to words."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = in_word[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return span_hashes(rolling_sums(_LOWER_CODES[data]), starts, ends), starts


def _long_text_words(data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """The words of one text, worked off in blocks that end with a word."""
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data) and not _IS_SPACE[data[end]]:
            spaces = np.flatnonzero(_IS_SPACE[data[end : end + BLOCK_BYTES]])
            end = end + int(spaces[0]) if len(spaces) else min(end + BLOCK_BYTES, len(data))
        parts.append(_block_words(data[start:end], in_word)[0])
        start = end
    return np.concatenate(parts)


def batch_words(texts: Iterable[str | None], in_word: np.ndarray = ~_IS_SPACE) -> Iterator[np.ndarray]:
    """The word fingerprints of each text in order; none for null.

    Short texts are hashed together, about BLOCK_BYTES at a time.
    """
    waiting: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) > BLOCK_BYTES:
            yield from _joined_words(waiting, in_word)
            waiting, size = [], 0
        if len(data) > BLOCK_BYTES:
            yield _long_text_words(np.frombuffer(data, dtype=np.uint8), in_word)
        else:
            waiting.append(data)
            size += len(data) + 1
    yield from _joined_words(waiting, in_word)


def _joined_words(texts: list[bytes], in_word: np.ndarray) -> Iterator[np.ndarray]:
    if texts:
        hashes, starts = _block_words(np.frombuffer(b"\n".join(texts), dtype=np.uint8), in_word)
        ends = np.cumsum([len(text) + 1 for text in texts])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Fingerprints of all runs of `size` words, in order and with repeats.
    A shorter, non-empty text has one: its whole sequence of words."""
    count = min(size, len(words))
    if not count:
        return np.empty(0, dtype=np.uint64)
    last = len(words) - count + 1
    total = np.full(last, count, dtype=np.uint64)
    for i in range(count):
        total = total * np.uint64(_BASE) + words[i : i + last]
    return mix(total)


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """The distinct shingle fingerprints of each text, sorted."""
    for words in batch_words(texts):
        found = shingles(words, size)
        found.sort()
        yield found[np.flatnonzero(np.diff(found, prepend=~found[:1]))] if len(found) else found
