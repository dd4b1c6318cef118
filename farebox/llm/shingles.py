"""Word shingles of texts as sets of 64-bit hashes, worked out over byte arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
BYTES_AT_ONCE = 1 << 20

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
for _upper in range(ord("A"), ord("Z") + 1):
    BYTE_CODES[_upper] = BYTE_CODES[_upper + 32]
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
BASE = 0x9E3779B97F4A7C15 | 1
BASE_INVERSE = pow(BASE, -1, 2**64)
PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; no two become one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word in UTF-8 bytes that end with a blank; A-Z count as a-z.

    The hash is a polynomial of the word's bytes, taken as a difference of running sums.
    """
    blank = IS_BLANK[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data))[starts]), starts


def texts_as_word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn, worked out for about a megabyte of texts at once."""
    at = 0
    while at < len(texts):
        parts, ends, size = [], [], 0
        while at < len(texts) and (size < BYTES_AT_ONCE or not parts):
            parts.append((texts[at] or "").encode("utf-8", "surrogatepass") + b"\n")
            size += len(parts[-1])
            ends.append(size)
            at += 1
        words, starts = word_hashes(np.frombuffer(b"".join(parts), np.uint8))
        first = 0
        for stop in np.searchsorted(starts, ends).tolist():
            yield words[first:stop]
            first = stop


def runs_of(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash for each run of as many words as there are places."""
    n = len(words) - len(places) + 1
    return mixed(sum(words[k : n + k] * place for k, place in enumerate(places)))


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text its set of shingles, sorted; a text of fewer words is one shingle, one without words has none."""
    for words in texts_as_word_hashes(texts):
        n = len(words)
        if n >= SHINGLE_WORDS:
            yield np.unique(runs_of(words, PLACES))
        elif n:
            yield mixed((words * PLACES[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n))
        else:
            yield words


def alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least `percent` of their union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)
