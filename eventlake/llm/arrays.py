"""Words and shingles of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than ASCII white space; A-Z count as a-z. Equal words have equal hashes. Two different
words share one with a chance of about one in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Working arrays take about 40 times as much.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_STEP = 0x9E3779B97F4A7C15


def powers(n: int, base: int = _STEP) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about ``limit`` bytes, with the place of the first; NULL reads as empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if run and size + len(data) > limit:
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


def word_hashes(texts: list[bytes], apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the place of its first word (one more entry marks the end).

    ``apart`` says for each byte whether it separates words; the line feed must.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = ~apart[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    begins, ends = edges[::2], edges[1::2]
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    bounds = np.searchsorted(begins, offsets)
    if not len(begins):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - begins
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    return mixed(np.add.reduceat(_BYTE[data[inside]] * powers(int(lengths.max()))[place], first)), bounds


def shingle_sets(texts: list[bytes], words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text. A shorter text is one shingle; one without words has none."""
    hashes, bounds = word_hashes(texts)
    weights = powers(words, 0xD6E8FEB86659FD93)
    n = max(len(hashes) - words + 1, 0)
    shingles = np.zeros(n, np.uint64)
    for k in range(words):
        shingles += hashes[k : k + n] * weights[k]
    shingles = mixed(shingles)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            yield np.unique(shingles[a : b - words + 1])
        elif b > a:
            yield mixed((hashes[a:b] * weights[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
