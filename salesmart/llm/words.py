"""Splitting UTF-8 text into words and hashing them with numpy.

All separators are ASCII, so texts are cut as bytes: every byte of a non-ASCII
letter is 0x80 or above and always belongs to a word.  A word's hash is a
polynomial in a random 64-bit value per byte.  Differences of a running sum give
the hashes of all words of a buffer at once, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALPHANUMERIC = np.ones(256, dtype=bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BYTE_VALUES = np.random.default_rng(42).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _grow_powers(size: int) -> None:
    """Powers of the hash base and of its inverse modulo 2**64, kept per process."""
    global _powers, _inverses
    if len(_powers) >= size:
        return
    inverse = pow(int(_BASE), -1, 2**64)
    for base, name in ((int(_BASE), "_powers"), (inverse, "_inverses")):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        globals()[name] = np.cumprod(steps, dtype=np.uint64)


def encode(text: str | None) -> bytes:
    """UTF-8 bytes with A-Z in lower case; a null is an empty text."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass").lower()


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hash_words(
    data: bytes, separators: np.ndarray, prefix: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start offset and last byte of each word of ``data``.

    With ``prefix``, only that many first bytes of a longer word count for its hash.

    The buffer is worked through in blocks of about ``BLOCK_BYTES``, each ended at a
    separator, so the memory needed beside the result does not grow with the text.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    hashes, starts, lasts = [], [], []
    at = 0
    while at < len(raw):
        end = min(at + BLOCK_BYTES, len(raw))
        while end < len(raw) and not separators[raw[end]]:
            end += 1
        block = raw[at:end]
        begins, ends = word_spans(block, separators)
        if len(begins):
            _grow_powers(len(block) + 1)
            sums = np.zeros(len(block) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_VALUES[block] * _powers[: len(block)], out=sums[1:])
            lasts.append(block[ends - 1])
            if prefix:
                ends = np.minimum(ends, begins + prefix)
            value = (sums[ends] - sums[begins]) * _inverses[begins]
            hashes.append(value ^ (value >> np.uint64(32)))
            starts.append(begins + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(lasts)


def hash_texts(
    texts: Iterable[str | None], separators: np.ndarray, prefix: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and last bytes of many texts in a row, and the bounds of each text.

    Words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    encoded = [encode(t) for t in texts]
    offsets = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    hashes, starts, lasts = hash_words(b" ".join(encoded), separators, prefix)
    return hashes, lasts, np.searchsorted(starts, offsets)


def slices(texts: pd.Series, max_chars: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``max_chars`` characters; a longer text stands alone."""
    sizes = texts.str.len().fillna(0).to_numpy(dtype=np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_chars:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
