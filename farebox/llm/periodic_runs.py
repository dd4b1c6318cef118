"""Find and collapse passages that repeat the same few words over and over.

A run is a stretch of words that repeats with a period: words that far apart
are the same.  The words of many texts are compressed together by recursive
pairing: in each round neighbours are replaced by one symbol for the pair, the
most frequent pairs first, until each text is one symbol.  Every symbol stands
for the same words wherever it occurs, so runs that cross the middle of its
pair are worked out once and copied to all its places.  A run's smallest
enclosing symbol holds all of it, so the longest stretches found are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A run has at least this many words and at least this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Texts are compressed together up to about this many words.
WORDS_AT_ONCE = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """Numbers spread over 64 bits."""
    out = (numbers.astype(np.uint64) + np.uint64(1)) * BASE
    out = (out ^ out >> np.uint64(32)) * MIX
    return out ^ out >> np.uint64(29)


class Sums:
    """Running sums over word numbers by which stretches are compared without reading them."""

    def __init__(self, words: np.ndarray):
        self.powers = np.concatenate([[np.uint64(1)], np.full(len(words), BASE)]).cumprod(dtype=np.uint64)
        self.sums = np.concatenate([[np.uint64(0)], (scrambled(words) * self.powers[:-1]).cumsum(dtype=np.uint64)])

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether `length` words from a on equal those from b on; a is not behind b."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b - a] == self.sums[b + length] - self.sums[b]

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, `most` at most, agree from a and b on, or before a and b if `back`."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(a - half, b - half, half) if back else self.equal(a, b, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def pick_pairs(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions whose symbol is joined with the next one: the most frequent pairs first, none overlapping."""
    keys = symbols[:-1] * (symbols.max() + 1) + symbols[1:]
    _, of, counts = np.unique(keys, return_inverse=True, return_counts=True)
    rank = (np.log2(counts).astype(np.uint64)[of] << np.uint64(58)) | scrambled(of) >> np.uint64(6) | np.uint64(1)
    rank[ends[:-1]] = 0  # texts stay apart
    # Among neighbours with the same pair, as in a run of one word, every other one is taken.
    new = np.concatenate([[True], rank[1:] != rank[:-1]])
    start = np.maximum.accumulate(np.where(new, np.arange(len(rank)), 0))
    before = np.concatenate([[np.uint64(0)], rank[:-1]])[start]
    last = np.concatenate([np.flatnonzero(new)[1:], [len(rank)]])[new.cumsum() - 1]
    after = np.concatenate([rank, [np.uint64(0)]])[last]
    return np.flatnonzero((rank > 0) & (rank > before) & (rank > after) & ((np.arange(len(rank)) - start) % 2 == 0))


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each count its own number that many times, and the numbers from 0 up beside it."""
    of = np.repeat(np.arange(len(counts)), counts)
    return of, np.arange(len(of)) - np.repeat(counts.cumsum() - counts, counts)


def crossing_runs(sums: Sums, at: np.ndarray, left: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pair, start in it, end and period of runs across the middle of pairs that begin at `at`.

    A run of four periods has two of them on one side of the middle.
    """
    end, middle = at + total, at + left
    pair, period = spread(np.minimum(total // LEAST_PERIODS, np.maximum(left, total - left) // 2))
    period += 1
    found = []
    for before in (True, False):
        fits = 2 * period <= (left if before else total - left)[pair]
        of, q = pair[fits], period[fits]
        first = middle[of] - 2 * q if before else middle[of]
        twice = sums.equal(first, first + q, q)
        of, q, first = of[twice], q[twice], first[twice]
        stop = first + 2 * q + sums.shared(first + q, first + 2 * q, end[of] - first - 2 * q)
        start = first - sums.shared(first, first + q, first - at[of], back=True)
        kept = (start < middle[of]) & (stop > middle[of]) & (stop - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q))
        found.append([column[kept] for column in (of, start - at[of], stop - at[of], q)])
    return tuple(np.concatenate(columns) for columns in zip(*found))


def longest(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """The stretches that no other of the same period holds, each with its smallest period, by start and period."""
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reach = period * (stop.max(initial=0) + 1) + stop
    outer = np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])[: len(reach)]
    start, stop, period = start[outer], stop[outer], period[outer]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    new = np.concatenate([[True], (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])])[: len(start)]
    start, stop, period = start[new], stop[new], period[new]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def compressed_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and period of all runs in texts of the given sizes that stand one after another in `words`."""
    sums = Sums(words)
    symbols, at, length = words, np.arange(len(words)), np.ones(len(words), "i8")
    text = np.repeat(np.arange(len(sizes)), sizes)
    named = int(words.max(initial=0)) + 1
    found = [np.zeros((3, 0), "i8")]
    while len(text) and (text[1:] == text[:-1]).any():
        joined = pick_pairs(symbols, np.append(text[1:] != text[:-1], True))
        keys = symbols[joined] * named + symbols[joined + 1]
        _, example, of, uses = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        place = joined[example]
        pair, start, stop, period = crossing_runs(sums, at[place], length[place], length[place] + length[place + 1])
        # Every use of the pair has the same runs.
        run, use = spread(uses[pair])
        offset = at[joined][np.argsort(of, kind="stable")[(uses.cumsum() - uses)[pair[run]] + use]]
        found.append(np.stack([offset + start[run], offset + stop[run], period[run]]))

        symbols, length = symbols.copy(), length.copy()
        symbols[joined] = named + of
        length[joined] += length[joined + 1]
        kept = np.ones(len(symbols), bool)
        kept[joined + 1] = False
        symbols, length, at, text = symbols[kept], length[kept], at[kept], text[kept]
        named += len(uses)
    return longest(*np.concatenate(found, axis=1))


def plain_runs(words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of one text, found by comparing it with itself at every distance."""
    found = [np.zeros((3, 0), "i8")]
    for period in range(1, len(words) // LEAST_PERIODS + 1):
        same = np.concatenate([[0], words[period:] == words[:-period], [0]]).astype("i1")
        start, stop = np.flatnonzero(np.diff(same) == 1), np.flatnonzero(np.diff(same) == -1) + period
        long = stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start[long], stop[long], np.full(long.sum(), period)]))
    return longest(*np.concatenate(found, axis=1))


def runs_hold(words: np.ndarray, text: np.ndarray, runs: tuple[np.ndarray, ...]) -> bool:
    """Whether runs repeat word by word and end where they should.  Running sums could in theory mistake two stretches."""
    start, stop, period = runs
    of, step = spread(stop - start - period)
    at = start[of] + step
    right, left = stop < len(words), start > 0
    longer = lambda a, b: (words[a] == words[b]) & (text[a] == text[b])
    return (
        bool((words[at] == words[at + period[of]]).all())
        and not longer(stop[right], (stop - period)[right]).any()
        and not longer(start[left] - 1, (start + period)[left] - 1).any()
    )


def all_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of texts that stand one after another, checked word by word."""
    runs = compressed_runs(words, sizes)
    if runs_hold(words, np.repeat(np.arange(len(sizes)), sizes), runs):
        return runs
    found = []
    for first, size in zip(sizes.cumsum() - sizes, sizes):
        start, stop, period = plain_runs(words[first : first + size])
        found.append(np.stack([start + first, stop + first, period]))
    return tuple(np.concatenate(found, axis=1))


def collapse(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and the text without repetitions."""
    split = [(text or "").encode().split() for text in texts]  # bytes split at the six ASCII blanks only
    words = [word for found in split for word in found]
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(found) for found in split], "i8")
    coded = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), "i8", len(words))
    start, stop, period = all_runs(coded, sizes)

    steps = np.zeros(len(words) + 1, "i8")
    np.add.at(steps, start + period, 1)
    np.add.at(steps, stop, -1)
    kept = steps.cumsum() == 0
    ends = sizes.cumsum()
    of = np.searchsorted(ends, start, side="right")
    runs: list[list[dict]] = [[] for _ in texts]
    for text, first, size, q in zip(of.tolist(), (start - (ends - sizes)[of]).tolist(), (stop - start).tolist(), period.tolist()):
        runs[text].append({"start": first, "length": size, "period": q})
    whole = np.add.reduceat(np.append(~kept[:-1], False), ends - sizes) == 0 if len(texts) else []
    joined = []
    for found, first, size, complete in zip(split, ends - sizes, sizes, whole):
        left = found if complete or not size else [word for word, keep in zip(found, kept[first : first + size].tolist()) if keep]
        joined.append(b" ".join(left).decode())
    return runs, joined


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and collapsed for every row of `docs` (doc_id, text).

    `runs` lists start (word number from 0), length and period, by start, then
    period, of every stretch of at least six words and four periods that
    neither neighbour extends.  `collapsed` is the text without the words that
    any run holds after its first period, joined by single spaces.

    A null, empty or blank text has no words, no runs and an empty `collapsed`.
    Rows with equal doc_id or text are each worked out; other columns are
    ignored.  A text of any length is taken whole.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            first, held = 0, 0
            for k, text in enumerate(texts):
                held += len(text or "") // 6  # about as many words
                if held >= WORDS_AT_ONCE or k + 1 == len(texts):
                    runs, joined = collapse(texts[first : k + 1])
                    columns = [batch.column("doc_id").slice(first, len(runs)), pa.array(runs, span), pa.array(joined, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])
                    first, held = k + 1, 0

    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document with its number of runs, its longest run and SHA-256 digests of all runs and of the collapsed text.

    The longest run is the one with most words, then the smallest start, then
    the smallest period; its fields are null if there is none.
    `exponent_milli` is how often the period fits, in thousandths.
    """
    longest_run = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("s"), r["period"].alias("p"))))
    line = lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))
    found = periodic_runs(docs).withColumn("_longest", longest_run)
    length, period = -F.col("_longest.l"), F.col("_longest.p")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest.s").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.call_function("div", 1000 * length, period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
