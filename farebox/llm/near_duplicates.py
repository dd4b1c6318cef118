"""Near-duplicate documents by circulant MinHash.

One permutation places a document's shingles on a ring of 2^32 numbers; a
second one, circularly shifted by 0, 1, 2 ... places, gives the coordinates of
the signature.  Documents that agree on all coordinates of a band are
candidates, and a link is made only if their full sets are alike.

Equal sets are one document from the start.  Within a band's bucket, members
are first held against one member at a time, at most one comparison per
document and pass.  That joins most of a large group.  Members that are still
in different components are then compared in blocks of about a thousand, with
one matrix product for a block and no row for a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import EARLY_FILTER, stored
from farebox.llm.graph import components
from farebox.llm.shingles import alike, mixed, shingle_sets

LEAST_PERCENT = 75
# At a similarity of 0.75, 32 bands of 4 miss a pair once in 190,000; nearly all pairs are well above.
BANDS, BAND_ROWS = 32, 4
SHINGLES_AT_ONCE = 2048
# Pairs go on to the full comparison if this many coordinates agree in their low byte.
# At a similarity of 0.75 that is 96 on average, give or take 5.
LIKELY_COORDINATES = 60
# Passes of one comparison per document, before all members of a bucket that are still apart are compared.
PASSES = 2
# Sets are compared in blocks of at most about so many documents and shingles.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 1 << 20


def second_permutation(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingles: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """Coordinate k is the lowest place that any shingle gets from the second permutation shifted by k."""
    ring = (shingles >> np.uint64(32)).astype(np.uint32)  # the first permutation: evenly spread hashes
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(ring), SHINGLES_AT_ONCE):
        places = second_permutation(ring[None, at : at + SHINGLES_AT_ONCE] + shifts)
        np.minimum(lowest, places.min(axis=1), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return keys.view(np.int64)


SIGNED = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def signed_documents(docs: DataFrame) -> DataFrame:
    """Per document: size of its shingle set, the set's 128-bit hash, its band keys (none for an empty set) and low signature bytes."""
    numbers = [(name, pa.int64()) for name in ("doc_id", "n_shingles", "set_a", "set_b")]
    schema = pa.schema([*numbers, ("bands", pa.list_(pa.int64())), ("sketch", pa.binary())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, firsts, seconds, bands, sketches = [], [], [], [], []
            for own in shingle_sets(batch.column(1).to_pylist()):
                sizes.append(len(own))
                firsts.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                seconds.append(int(mixed(own + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                coordinates = signature(own)
                bands.append(band_keys(coordinates) if len(own) else [])
                sketches.append(coordinates.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, t) for x, t in zip((sizes, firsts, seconds, bands, sketches), schema.types[1:])]], schema=schema
            )

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNED)


def likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of `pairs` (a, b) whose signatures agree well enough for the full comparison to be worth while."""
    joined = (
        pairs.join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .select("a", "b", "sketch_a", "sketch_b")
    )

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(len(batch), -1) for k in (2, 3))
            yield batch.select([0, 1]).filter(pa.array((one == other).sum(axis=1) >= LIKELY_COORDINATES))

    return joined.mapInArrow(agree, "a long, b long")


def verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose full shingle sets are alike."""
    texts = docs.select("doc_id", "text")
    joined = (
        pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = None, None
        for batch in batches:
            keep = []
            for a, text_a, b in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), shingle_sets(batch.column(3).to_pylist())):
                if a != known:
                    known, own = a, next(shingle_sets([text_a]))
                keep.append(alike(own, b, percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return joined.mapInArrow(compare, "a long, b long")


def open_members(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the buckets that reach over several components of `links`, with their component."""
    labels = components(links).withColumnRenamed("id", "doc_id")
    members = stored(
        shared.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")),
        "members",
    )
    spans = members.groupBy("band").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    return stored(members.join(spans.where("_low < _high").select("band"), "band", "left_semi"), "open")


def apart(percent: int) -> Column:
    """Whether two members are in different components and near enough in size to be alike."""
    return (F.col("component") != F.col("_component")) & (
        100 * F.least("n_shingles", "_n_shingles") >= percent * F.greatest("n_shingles", "_n_shingles")
    )


def one_each(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each member at most one pair, with the document that leads one of its buckets in this turn."""
    entry = F.struct(F.xxhash64(F.lit(turn), "doc_id").alias("draw"), "doc_id", "n_shingles", "component")
    leads = stored(members.groupBy("band").agg(F.min(entry).alias("lead")), "leads").select(
        "band", "lead.draw", *[F.col(f"lead.{c}").alias(f"_{c}") for c in ("doc_id", "n_shingles", "component")]
    )
    met = members.join(leads, "band").where(apart(percent)).groupBy("doc_id").agg(F.min(F.struct("draw", "_doc_id")).alias("lead"))
    return met.select(F.least("doc_id", "lead._doc_id").alias("a"), F.greatest("doc_id", "lead._doc_id").alias("b")).distinct()


def set_blocks(members: DataFrame) -> DataFrame:
    """Members of each bucket in blocks of bounded size, such that all that lie in different components meet: once or more as row and column.

    Two such members cannot both be in the bucket's largest component, so only the others are rows.
    """
    parts = stored(members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size")), "parts")
    blocks = lambda n, size: F.greatest(F.ceil(n / BLOCK_DOCUMENTS), F.ceil(size / BLOCK_SHINGLES)).cast("int")
    buckets = (
        parts.groupBy("band")
        .agg(F.max(F.struct("n", "size", "component")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size"))
        .select(
            F.col("band").alias("_band"),
            F.col("main.component").alias("main"),
            blocks(F.col("n"), F.col("size")).alias("columns"),
            F.greatest(blocks(F.col("n") - F.col("main.n"), F.col("size") - F.col("main.size")), F.lit(1)).alias("rows"),
        )
    )
    known = members.join(buckets, F.col("band") == F.col("_band"))
    own = lambda salt, count: F.pmod(F.xxhash64(F.lit(salt), "doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    kept = ["band", "doc_id", "component"]
    rows = known.where("component <> main").select(*kept, F.lit(True).alias("is_row"), own(0, "rows").alias("i"), every("columns").alias("j"))
    columns = known.select(*kept, F.lit(False).alias("is_row"), every("rows").alias("i"), own(1, "columns").alias("j"))
    return rows.unionByName(columns)


def shared_counts(rows: list[np.ndarray], columns: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each row's set shares with each column's, as a product of incidence matrices."""
    known, at = np.unique(np.concatenate(rows), return_inverse=True)
    found = np.concatenate(columns)
    place = np.minimum(np.searchsorted(known, found), len(known) - 1)
    there = known[place] == found
    of_row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    of_column = np.repeat(np.arange(len(columns)), [len(x) for x in columns])[there]
    place = place[there]
    shared = np.zeros((len(rows), len(columns)), np.float32)
    for start in range(0, len(known), SHINGLES_AT_ONCE):
        one, other = (np.zeros((n, min(SHINGLES_AT_ONCE, len(known) - start)), np.float32) for n in shared.shape)
        for matrix, owner, number in ((one, of_row, at), (other, of_column, place)):
            inside = (number >= start) & (number < start + SHINGLES_AT_ONCE)
            matrix[owner[inside], number[inside] - start] = 1
        shared += one @ other.T
    return shared


def links_apart(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that lie in different components so far, by their full shingle sets.

    Sets are compared a block at a time.  Of a block's links, only as many are returned as join the same components.
    """
    ids = stored(members.select(F.col("doc_id").alias("_id"), "n_shingles").distinct(), "ids").where("n_shingles > 0")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.tobytes() for own in shingle_sets(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["_id", "shingles"])

    # By their ids, Spark leaves out most other documents before the shuffle.
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
    sets = stored(texts.mapInArrow(sets_of, "_id long, shingles binary"), "sets", EARLY_FILTER)
    key = ["band", "i", "j"]
    dealt = set_blocks(members).join(sets, F.col("doc_id") == F.col("_id")).drop("_id").repartition(*key).sortWithinPartitions(*key)

    def compare(group: list[dict]) -> tuple[list[int], list[int]]:
        sides = [[x for x in group if x["is_row"] == side] for side in (True, False)]
        if not all(sides):
            return [], []
        rows, columns = ([np.frombuffer(x["shingles"], np.uint64) for x in side] for side in sides)
        sizes = np.array([len(x) for x in rows])[:, None] + np.array([len(x) for x in columns])
        shared = shared_counts(rows, columns)
        (one, other), (id_a, id_b) = ([np.array([x[c] for x in side]) for side in sides] for c in ("component", "doc_id"))
        linked = 100 * shared >= percent * (sizes - shared)
        _, label = np.unique(np.concatenate([one, other]), return_inverse=True)
        joined: list[tuple[int, int]] = []
        for a in range(len(one)):
            met = np.flatnonzero(linked[a])
            labels, first = np.unique(label[len(one) + met], return_index=True)
            new = labels != label[a]
            joined += [(int(id_a[a]), int(b)) for b in id_b[met[first[new]]]]
            label[np.isin(label, labels)] = label[a]
        return [min(pair) for pair in joined], [max(pair) for pair in joined]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, lambda row: (row["band"], row["i"], row["j"])):
            a, b = compare(list(group))
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return dealt.mapInArrow(find, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row per document: n_shingles, component_id (smallest doc_id reachable by links) and kept (it is that one).

    Null, empty and blank texts have no shingles and link with nothing.  Rows
    that repeat a doc_id count as one document if their texts are equal.  An
    empty table gives no rows; columns other than doc_id and text are ignored.
    """
    signed = stored(signed_documents(docs), "signed")
    some = signed.where("n_shingles > 0")
    same_set = ["n_shingles", "set_a", "set_b"]
    sets = stored(some.groupBy(*same_set).agg(F.min("doc_id").alias("first_id")), "sets")
    # From here on, one document stands for all with its set.
    entries = stored(
        some.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "n_shingles", F.explode("bands").alias("band")),
        "bands",
    )
    buckets = stored(entries.groupBy("band").count().where("count > 1").select("band"), "buckets")
    shared = stored(entries.join(buckets, "band"), "shared")  # members of buckets with company
    sketches = stored(
        signed.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "sketch").dropDuplicates(["doc_id"]), "sketches"
    )

    members = shared.withColumn("component", F.col("doc_id"))
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    for turn in range(PASSES):
        links = links.unionByName(stored(verified(likely(one_each(members, turn, percent), sketches), docs, percent), "verified"))
        members = open_members(shared, links)
    links = links.unionByName(stored(links_apart(members, docs, percent), "links-apart"))
    labels = components(links)
    groups = stored(
        sets.join(labels.withColumnRenamed("id", "first_id"), "first_id", "left").select(
            *[F.col(c).alias(f"_{c}") for c in same_set], F.coalesce("component", "first_id").alias("component_id")
        ),
        "groups",
    )
    match = (F.col("set_a") == F.col("_set_a")) & (F.col("set_b") == F.col("_set_b")) & (F.col("n_shingles") == F.col("_n_shingles"))
    return signed.join(groups, match, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of `docs` but for near duplicates; of each group the document with the smallest doc_id stays."""
    gone = near_duplicate_groups(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
