"""Hashes of words and of runs of words, computed over a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_FOLD = np.arange(256)
_FOLD[65:91] += 32  # A-Z
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mixed(_FOLD.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of ``texts``, A-Z folded to lower case, and where each text's words begin, with the end.

    Equal words have equal hashes: a word's bytes are weighed with powers of an
    odd number, and sums over all bytes before its end and before its start differ
    by the word's own part.
    """
    whole = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    data = np.frombuffer(b"\n".join(whole), np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in whole])])
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + _PIECE - 1, side="right")))
        stop = ends[last - 1]
        n = int(stop - at)
        up, down = (_UP, _DOWN) if n <= _PIECE else (_powers(_BASE, n), _powers(_INVERSE, n))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data[at:stop]] * up[:n], dtype=np.uint64)])
        a, b = starts[first:last] - at, ends[first:last] - at
        hashes[first:last] = mixed((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        first = last
    return hashes, np.searchsorted(starts, begins)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words; of all its words together if it has fewer, and none without words."""
    words, begins = word_hashes(texts)
    weights = _powers(0xD6E8FEB86659FD93, size + 1)[1:]
    runs = sum((words[k : len(words) - size + 1 + k] * weights[k] for k in range(size)), np.zeros(max(0, len(words) - size + 1), np.uint64)) if len(words) >= size else words[:0]
    runs = mixed(runs)
    sets = []
    for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            sets.append(mixed(np.array([(words[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)])))
        else:
            sets.append(words[:0])
    return sets
