"""Words and word shingles of UTF-8 text as 64-bit hashes, vectorised over bytes."""

from __future__ import annotations

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed at once; longer texts are cut between words.
_PIECE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS = np.ones(0, np.uint64)
_INVERSES = np.ones(0, np.uint64)


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of a polynomial over ``data``, and what scales a difference of two.

    ``(sums[j] - sums[i]) * scale[i]`` is the hash of ``data[i:j]`` wherever it stands.
    """
    global _POWERS, _INVERSES
    if len(_POWERS) <= len(data):
        size = max(_PIECE, len(data)) + 1
        _POWERS = np.cumprod(np.full(size, _BASE, np.uint64))
        _INVERSES = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _POWERS[:len(data)], out=sums[1:])
    return sums, _INVERSES


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word ``[^\\x20\\x09-\\x0D]+``, with A-Z taken as a-z."""
    data = np.frombuffer(text, np.uint8)
    out, start = [], 0
    while start < len(data):
        end = start + _PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        piece = _LOWER[data[start:end]]
        inside = np.zeros(len(piece) + 2, np.int8)
        inside[1:-1] = ~_SPACE[piece]
        turns = np.diff(inside)
        first, last = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        sums, scale = byte_sums(piece)
        out.append(mix((sums[last] - sums[first]) * scale[first]))
        start = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct runs of ``words`` words, sorted; a shorter text counts as one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    count = len(hashes) - run + 1
    out = hashes[:count] + np.uint64(run)
    for k in range(1, run):
        out = mix(out) + hashes[k:k + count]
    return np.unique(out)
