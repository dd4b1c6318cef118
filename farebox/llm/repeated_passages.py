"""Passages that repeat across documents, by a sparse suffix array.

Suffixes are kept only where the words themselves say so: at positions whose
run of GRAM words has the lowest hash within WINDOW neighbouring runs.  Two
copies of a passage of GRAM + WINDOW - 1 words or more therefore keep a suffix
at the same place.  Kept suffixes that begin alike are sorted, neighbours are
compared to see how far the match goes on, and a second sort by the words in
front extends it to the left.

A match is followed for WINDOW words at most, since the next kept suffix takes
over there.  What is sorted is thus of limited size per suffix, and a passage
that very many documents share spreads over tasks like any other rows.

Which document keeps a passage is then settled for each run of words of the
least length by itself, among the documents that hold all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored
from farebox.llm.shingles import BASE, BASE_INVERSE, mixed, powers, runs_of, texts_as_word_hashes

LEAST_WORDS = 50
GRAM = 16
WINDOW = LEAST_WORDS - GRAM + 1
GRAM_PLACES = np.random.default_rng(5).integers(1, 2**63, GRAM, dtype=np.uint64) | np.uint64(1)


def sliding(values: np.ndarray, width: int, lowest: np.ufunc) -> np.ndarray:
    """Lowest (or highest) value of each window, in steps that double the width."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = lowest(values[:-step], values[step:])
        done += step
    return values


def kept_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the kept suffixes and the hashes of their first GRAM words."""
    if len(words) < LEAST_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = runs_of(words, GRAM_PLACES)
    lows = sliding(grams, WINDOW, np.minimum)
    # A run is the lowest of some window if it equals the highest of the lows of the windows around it.
    around = np.concatenate([np.zeros(WINDOW - 1, np.uint64), lows, np.zeros(WINDOW - 1, np.uint64)])
    at = np.flatnonzero(sliding(around, WINDOW, np.maximum) == grams)
    return at, grams[at]


def suffix_table(docs: DataFrame) -> DataFrame:
    """One row per kept suffix: gram, doc_id and position in words."""
    schema = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32())])

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, grams = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc_id, words in zip(batch.column(0).to_pylist(), texts_as_word_hashes(batch.column(1).to_pylist())):
                at, gram = kept_suffixes(words)
                ids += [doc_id] * len(at)
                places.append(at)
                grams.append(gram)
            columns = [np.concatenate(grams).view(np.int64), pa.array(ids, pa.int64()), np.concatenate(places).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(keep, "gram long, doc_id long, at int")


def with_context(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The words behind and in front of each suffix that begins like another, four bytes a word."""
    wanted = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("at", "gram")).alias("suffixes"))
    joined = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "suffixes.at", "suffixes.gram")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["gram", "doc_id", "at", "behind", "before"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        for batch in batches:
            ids, texts, places, grams = (batch.column(k).to_pylist() for k in range(4))
            rows: list[list] = [[] for _ in names]
            for doc_id, words, at, gram in zip(ids, texts_as_word_hashes(texts), places, grams):
                codes = (words >> np.uint64(32)).astype(">u4")
                backward = codes[::-1]
                for p, g in zip(at, gram):
                    front = len(codes) - p
                    for column, value in zip(
                        rows,
                        (g, doc_id, p, codes[p + GRAM : p + GRAM + WINDOW].tobytes(), backward[front : front + WINDOW].tobytes()),
                    ):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(r, k) for r, k in zip(rows, kinds)], names)

    return joined.mapInArrow(cut, "gram long, doc_id long, at int, behind binary, before binary")


def common_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows of words, how many agree from the start."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


def neighbour_matches(suffixes: DataFrame, context: str) -> DataFrame:
    """How many words of `context` each suffix shares with the neighbours it gets by sorting.

    Partitions hold consecutive stretches of the sorted suffixes.  The rows at
    their edges are sorted and compared once more among themselves.
    """
    columns = ["gram", "doc_id", "at", context]
    fields = f"gram long, doc_id long, at int, {context} binary, words int"

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last row so far waits for its next neighbour
        first = True
        for batch in batches:
            if not len(batch):
                continue
            rows = batch if held is None else pd.concat([held[columns], batch], ignore_index=True)
            width = 4 * WINDOW
            data = np.frombuffer(b"".join(x.ljust(width, b"\0") for x in rows[context]), ">u4").reshape(len(rows), -1).astype(np.int64)
            sizes = rows[context].map(len).to_numpy() // 4
            grams = rows["gram"].to_numpy()
            shared = np.minimum(common_words(data[1:], data[:-1]), np.minimum(sizes[1:], sizes[:-1]))
            shared = np.where(grams[1:] == grams[:-1], shared, -1)  # -1: the neighbour begins otherwise
            best = np.maximum(np.append(-1, shared), np.append(shared, -1))
            if held is not None:
                best[0] = max(best[0], held["words"].iloc[0])
            rows = rows.assign(words=best, edge=False)
            if first:
                rows.loc[0, "edge"] = True
                first = False
            elif held["edge"].iloc[0]:
                rows.loc[0, "edge"] = True
            held = rows.iloc[-1:]
            yield rows.iloc[:-1]
        if held is not None:
            yield held.assign(edge=True)

    dealt = suffixes.select(*columns).repartitionByRange("gram", context, "doc_id", "at").sortWithinPartitions("gram", context, "doc_id", "at")
    found = stored(dealt.mapInPandas(compare, f"{fields}, edge boolean"), f"sorted-{context}")
    edges = found.where("edge").select(*columns).repartition(1).sortWithinPartitions("gram", context, "doc_id", "at")
    both = found.select("doc_id", "at", "words").unionByName(edges.mapInPandas(compare, f"{fields}, edge boolean").select("doc_id", "at", "words"))
    return both.groupBy("doc_id", "at").agg(F.max("words").alias("words")).where("words >= 0")


def joined_spans(spans: DataFrame) -> DataFrame:
    """Overlapping spans (doc_id, start, end) of a document as one."""

    def join_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_span: list | None = None
        for batch in batches:
            done = []
            for doc_id, start, end in batch.itertuples(index=False):
                if open_span and open_span[0] == doc_id and start <= open_span[2]:
                    open_span[2] = max(open_span[2], end)
                else:
                    if open_span:
                        done.append(open_span)
                    open_span = [doc_id, start, end]
            yield pd.DataFrame(done, columns=["doc_id", "start", "end"])
        if open_span:
            yield pd.DataFrame([open_span], columns=["doc_id", "start", "end"])

    dealt = spans.select("doc_id", "start", "end").repartition("doc_id").sortWithinPartitions("doc_id", "start")
    return dealt.mapInPandas(join_up, "doc_id long, start int, end int")


def long_runs(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` words, as a difference of running sums."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * powers(BASE_INVERSE, len(sums) - width))


def runs_inside(docs: DataFrame, spans: DataFrame, width: int) -> DataFrame:
    """run (a hash), doc_id and position of every run of `width` words inside the spans."""
    wanted = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = docs.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "spans.start", "spans.end")
    schema = pa.schema([("run", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, starts, ends = (batch.column(k).to_pylist() for k in range(4))
            for doc_id, words, first, last in zip(ids, texts_as_word_hashes(texts), starts, ends):
                runs = np.concatenate([long_runs(words[start:end], width) for start, end in zip(first, last)]).view(np.int64)
                places = np.concatenate([np.arange(start, end - width + 1, dtype=np.int32) for start, end in zip(first, last)])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (runs, np.full(len(runs), doc_id), places)], schema=schema)

    return joined.mapInArrow(cut, "run long, doc_id long, at int")


def stretches(runs: pd.DataFrame, width: int) -> pd.DataFrame:
    """Neighbouring runs with the same first document as one passage; runs come sorted, documents whole.

    Removed passages end where one that stays begins, and begin where it ends.
    """
    doc_id, at, first = (c.to_numpy() for _, c in runs.drop_duplicates(["doc_id", "at"]).items())
    new = np.ones(len(at), bool)
    new[1:] = (doc_id[1:] != doc_id[:-1]) | (at[1:] != at[:-1] + 1) | (first[1:] != first[:-1])
    begin = np.flatnonzero(new)
    docs, firsts, start = doc_id[begin], first[begin], at[begin].astype(np.int64)
    end = at[np.append(begin[1:], len(at)) - 1].astype(np.int64) + width
    stays, k = firsts == docs, np.arange(len(begin))
    before = np.maximum.accumulate(np.where(stays, k, 0))
    after = np.minimum.accumulate(np.where(stays, k, len(k) - 1)[::-1])[::-1]
    beside = lambda other: ~stays & stays[other] & (docs[other] == docs)
    cut_start = np.where(beside(before), np.maximum(start, end[before]), start)
    cut_end = np.where(beside(after), np.minimum(end, start[after]), end)
    found = pd.DataFrame({"doc_id": docs, "start": cut_start, "n_words": cut_end - cut_start, "first_doc_id": firsts, "removed": ~stays})
    return found[found["n_words"] > 0]


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of at least `least_words` words that occur elsewhere, too: one row per document and passage.

    Columns doc_id, start and n_words (in words), first_doc_id (the smallest
    doc_id that holds all of it) and removed (false where the passage stays, in
    that first document).  Passages with different first documents may overlap,
    but a removed one never takes words from one that stays: it is cut short
    there, and may then have fewer than `least_words` words.  Taking out all
    removed passages thus leaves every repeated run of `least_words` words
    whole in its first document; in a later one it stays only where it lies
    wholly under passages that stay there.

    Words are compared with A-Z as a-z.  Null and short texts have no passages;
    an empty table gives no rows; repeated rows count as one document; columns
    other than doc_id and text are ignored.
    """
    suffixes = stored(suffix_table(docs), "suffixes")
    grams = suffixes.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    repeated = stored(suffixes.join(stored(grams, "grams"), "gram").select("gram", "doc_id", "at"), "repeated")
    context = stored(with_context(docs, repeated), "context")
    behind = neighbour_matches(context, "behind").withColumnRenamed("words", "behind")
    before = neighbour_matches(context, "before").withColumnRenamed("words", "before")
    spans = behind.join(before, ["doc_id", "at"]).select(
        "doc_id", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + GRAM + F.col("behind")).alias("end")
    )
    long_spans = joined_spans(spans).where(F.col("end") - F.col("start") >= least_words)
    runs = stored(runs_inside(docs, long_spans, least_words), "runs")
    ends = [F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.min("at").alias("low"), F.max("at").alias("high")]
    firsts = runs.groupBy("run").agg(*ends).where("first_doc_id < last_doc_id or low < high").select("run", "first_doc_id")
    shared = runs.join(stored(firsts, "firsts"), "run").select("doc_id", "at", "first_doc_id")

    def whole_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the last document so far, which may go on
        for batch in batches:
            last = batch["doc_id"].searchsorted(batch["doc_id"].iloc[-1]) if len(batch) else 0
            if last or (held and len(batch) and held[-1]["doc_id"].iloc[-1] != batch["doc_id"].iloc[-1]):
                yield stretches(pd.concat([*held, batch.iloc[:last]]), least_words)
                held = []
            if len(batch):
                held.append(batch.iloc[last:])
        if held:
            yield stretches(pd.concat(held), least_words)

    return shared.repartition("doc_id").sortWithinPartitions("doc_id", "at").mapInPandas(
        whole_documents, "doc_id long, start long, n_words long, first_doc_id long, removed boolean"
    )
