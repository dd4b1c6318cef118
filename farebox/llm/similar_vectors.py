"""Near-duplicate vectors by a pivot permutation index.

Each vector is described by its nearest reference points, the pivots, in order
of nearness.  Inverted lists hold, for each label and pivot, the vectors that
have it among their nearest.  Vectors that share enough pivots are compared by
cosine in double precision, in the list of the first pivot they share.

Equal vectors of a label are one entry of the index, with the number of its
copies, so a vector that occurs a million times is compared once.  A long list is cut into blocks, and each pair of blocks is a group of its own.
Groups return counts and local components, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored
from farebox.llm.graph import components

LEAST_COSINE = 0.93
# Pivots are picked from a sample of at most this many vectors; every vector is indexed.
MOST_PIVOTS = 2048
VECTORS_PER_PIVOT = 100
# Two pivots are never closer than this, so a crowd of near copies has one pivot and agrees on the order of the others.
LEAST_PIVOT_COSINE_GAP = 0.8
NEAREST = 8
LEAST_SHARED = 2
BLOCK = 512


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def choose_pivots(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """Pivots by number of dimensions: sampled vectors, less those close to one taken before."""
    by_size: dict[int, list] = {}
    for v in sample:
        by_size.setdefault(len(v), []).append(v)
    pivots = {}
    for size, vectors in by_size.items():
        units = unit_rows(np.array(vectors, float))
        close = units @ units.T >= LEAST_PIVOT_COSINE_GAP
        taken: list[int] = []
        for k in range(len(units)):
            if not close[k, taken].any():
                taken.append(k)
        pivots[size] = units[taken]
    return pivots


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray | None) -> np.ndarray:
    """Numbers of the nearest pivots of each vector, nearest first; all share pivot 0 if there are too few."""
    if pivots is None or len(pivots) <= NEAREST:
        return np.zeros((len(vectors), 1), np.int32)
    nearness = unit_rows(vectors) @ pivots.T
    some = np.argpartition(-nearness, NEAREST, axis=1)[:, :NEAREST]
    order = np.argsort(-np.take_along_axis(nearness, some, 1), axis=1, kind="stable")
    return np.take_along_axis(some, order, 1).astype(np.int32)


def index_vectors(usable: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add `pivots`, each vector's permutation prefix."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["embedding"].map(len)
            for size, part in batch.groupby(sizes):
                near = nearest_pivots(np.stack(part["embedding"]).astype(float), pivots.get(size))
                yield part.assign(size=size, pivots=list(near))

    return usable.mapInPandas(describe, "vec_id long, label string, embedding array<double>, copies long, size int, pivots array<int>")


def linked_in_group(group: pd.DataFrame, least_cosine: float) -> pd.DataFrame:
    """Links between the vectors of two blocks of one list: per vector, to how many copies and the smallest id they join it to."""
    pivot, i, j = (int(group[c].iloc[0]) for c in ("pivot", "i", "j"))
    ids, block = group["vec_id"].to_numpy(), group["block"].to_numpy()
    units = unit_rows(np.stack(group["embedding"]).astype(float))
    near = np.stack(group["pivots"])
    own = np.unique(near)
    has = (near[:, :, None] == own).any(axis=1).astype(np.float32)
    candidate = has @ has.T >= min(LEAST_SHARED, near.shape[1])
    before = has[:, own < pivot]
    candidate &= before @ before.T == 0  # else the list of an earlier pivot compares them
    candidate &= ids[:, None] != ids
    if i != j:  # pairs inside a block belong to that block's own group
        candidate &= block[:, None] != block
    linked = candidate & (units @ units.T >= least_cosine)
    counts = linked @ group["copies"].to_numpy()
    root = ids.copy()
    while True:
        low = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (low == root).all():
            break
        root = low
    some = counts > 0
    return pd.DataFrame({"vec_id": ids[some], "n": counts[some], "root": root[some]})


def pivot_sample(vectors: DataFrame) -> list[list[float]]:
    """Up to MOST_PIVOTS vectors, drawn by their ids; only about four times as many leave their tasks."""
    count = vectors.count()
    wanted = min(MOST_PIVOTS, count // VECTORS_PER_PIVOT + 4 * NEAREST)
    draw = F.xxhash64("vec_id")
    drawn = vectors.where(F.pmod(draw, F.lit(1 << 30)) <= int(min(1.0, 4 * wanted / max(1, count)) * (1 << 30)))
    return [r.embedding for r in drawn.orderBy(draw, "vec_id").select("embedding").limit(wanted).collect()]


def vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per vector: n_links, component_id (smallest vec_id reachable) and kept (it is that one).

    Only vectors of the same label are linked.  Vectors without a label, or
    that are null, empty, zero or hold null or non-finite components, link
    with nothing, nor do vectors of different lengths or rows with the same
    vec_id.  An empty table gives no rows; other columns are ignored.  With
    NEAREST pivots or fewer, as in small tables, all vectors of a label share
    one list and are all compared.
    """
    parts = F.col("embedding")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    usable = vectors.where(F.col("label").isNotNull() & parts.isNotNull() & sound).select(
        "vec_id", F.col("label").cast("string").alias("label"), parts.cast("array<double>").alias("embedding")
    )
    same = ["label", "embedding"]
    distinct = stored(usable.groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")), "distinct")
    entries = distinct.select("vec_id", *same, "copies")
    indexed = stored(index_vectors(entries, choose_pivots(pivot_sample(entries))), "indexed")

    postings = indexed.withColumn("pivot", F.explode("pivots"))
    lists = stored(postings.groupBy("label", "size", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")), "lists")
    placed = postings.join(lists, ["label", "size", "pivot"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    groups = (
        placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "_other"), "j": F.greatest("block", "_other")})
        .groupBy("label", "size", "pivot", "i", "j")
    )
    found = stored(groups.applyInPandas(lambda g: linked_in_group(g, least_cosine), "vec_id long, n long, root long"), "found")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    reach = components(found.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    linked = (
        entries.join(counts, "vec_id", "left")
        .join(reach.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", *same, "copies", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "vec_id").alias("component"))
    )
    linked = stored(linked, "linked")
    # Copies take over what was found for their entry.
    copied = usable.join(linked.where("copies > 1").drop("vec_id", "copies"), same).select("vec_id", "n", "component")
    each = linked.where("copies = 1").select("vec_id", "n", "component").unionByName(copied)
    per_id = each.groupBy("vec_id").agg(F.max("n").alias("n"), F.min("component").alias("component"))
    return (
        vectors.select("vec_id")
        .join(per_id, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
            (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
        )
    )
