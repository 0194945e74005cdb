"""Words, shingles and their 64-bit hashes for many texts at once, with numpy inside tasks.

A word is a run of characters other than space and the control characters 9 to
13. Hashes are polynomials over the bytes, mixed at the end; equal words have
equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 2_000_000

_rng = np.random.default_rng(7)
_BYTE_VALUES = _rng.integers(0, 2**63, 256, dtype=np.uint64)
_SHINGLE_FACTORS = _rng.integers(0, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x5851F42D4C957F2D
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Hashes of the words (or runs of words) of several texts in a row; text ``i`` has ``first[i]`` up to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


class Places(NamedTuple):
    """Where words stand in the bytes of the texts joined by line ends: text ``i`` begins at byte ``begins[i]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the polynomial's base, and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[0][:size], _POWERS[1][:size]


def hash_words(texts: list[str], lower: bool = True) -> Words:
    """The words of each text, hashed; ``lower`` ignores the case of A-Z."""
    return place_words(texts, lower)[0]


def place_words(texts: list[str], lower: bool = True, apart: bytes = b"") -> tuple[Words, Places]:
    """The words of each text, hashed, and where they stand. The characters ``apart`` separate words too."""
    raw = [text.encode() for text in texts]
    joined = b"\n".join([*raw, b""])
    codes = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    breaks = _IS_SPACE.copy()
    breaks[list(apart)] = True
    space = breaks[codes]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(len(codes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[codes] * power, dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    begins = np.cumsum([0, *(len(text) + 1 for text in raw)])
    return Words(hashes, np.searchsorted(starts, begins)), Places(codes, starts, ends, begins)


def join_words(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each stretch of words, from the word positions ``starts`` up to ``ends``."""
    power, inverse = _powers(len(words.hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * power[:-1], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingles(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words; a text with fewer words has one shingle, its whole sequence."""
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(len(words.hashes))
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    runs = np.minimum(left, size).astype(np.uint64)
    for i in range(size):
        runs = runs + np.where(left > i, padded[i : i + len(left)] * _SHINGLE_FACTORS[i], np.uint64(0))
    keep = left >= size
    keep[words.first[:-1][counts > 0]] = True
    return Words(mix(runs[keep]), np.concatenate([[0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))]))


def slices(texts: Iterable[str | None], size: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts in order, a few megabytes at a time; a missing text is empty."""
    some, length = [], 0
    for text in texts:
        some.append(text or "")
        length += len(some[-1])
        if length > size:
            yield some
            some, length = [], 0
    if some:
        yield some
