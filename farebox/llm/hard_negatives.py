"""Find hard negatives: vectors of another label that score nearly as high with an anchor as its own kind does.

Scores are inner products of whole numbers, so they are exact.  Each vector
stores its angles to a few reference directions.  By the triangle inequality
of angles, the angle between an anchor and a vector lies between the
difference and the sum of their angles to any reference.  The cosines of those
limits, times both lengths and widened by more than the rounding error, bound
the score.  Only where such a range overlaps the window of scores that are
asked for is the score itself worked out.

Vectors travel in blocks, sorted so that neighbours have similar angles, and
ranges are compared for leaves of 64 vectors at a time.  Every block of
anchors meets every block of vectors once, in a join on numbered lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import stored

REFERENCES = 12
# Reference directions are picked among this many vectors; more would not find better ones.
SAMPLE = 512
LEAF = 64
ROWS_IN_BLOCK = 64 * LEAF
ANCHORS_IN_BLOCK = 256
# Blocks of vectors that share a lane, and with it one copy of the anchors.
BLOCKS_IN_LANE = 4
LEAST_LANES = 32

# Angles and lengths are rounded; this share of the product of two lengths is far above what that can change.
SLACK = 1e-5
NO_SCORE = np.iinfo(np.int64).min
MOST = 2.0**62

BLOCK = "block long, n int, ids binary, labels binary, parts binary, angles binary, wanted_ids binary, wanted_scores binary"
FIELDS = [part.split()[0] for part in BLOCK.split(", ")]


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite; NaN compares as greater than infinity."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def matrix(column: pa.Array, width: int, kind: str, fill: float = 0) -> np.ndarray:
    """A column of lists as rows of `width` numbers; what a shorter list lacks is `fill`."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.full((len(column), width), fill, dtype=kind)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def angles_to(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between vectors and unit directions; a zero vector's are 0, which its length makes harmless."""
    lengths = np.linalg.norm(vectors, axis=1)[:, None]
    return np.arccos(np.clip(vectors @ references.T / np.where(lengths > 0, lengths, 1), -1, 1))


def spread_directions(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit directions among the vectors, each as far as possible from those before it."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    chosen = units[:1]
    while 0 < len(chosen) < min(count, len(units)):
        chosen = np.vstack([chosen, units[np.argmin((units @ chosen.T).max(axis=1))]])
    return chosen if len(chosen) else np.eye(1, vectors.shape[1])


def packed(rows: DataFrame, width: int, references: np.ndarray, size: int, wanted: int) -> DataFrame:
    """Rows with vec_id, label, vector, wanted_ids and wanted_scores as blocks of up to `size`, similar vectors side by side."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[pa.RecordBatch] = []

        def block(table: pa.Table) -> pa.RecordBatch:
            nonlocal number
            column = lambda name: table.column(name).combine_chunks()
            parts = matrix(column("vector"), width, "f8")
            angles = angles_to(parts, references)
            nearest = angles.argmin(axis=1)
            labels = column("label").to_numpy()
            order = np.lexsort((angles[np.arange(len(parts)), nearest], nearest, labels))
            kind = "f4" if np.abs(parts).max(initial=0) < 1 << 24 else "f8"  # whole numbers up to there fit 32 bits
            columns = [
                column("vec_id").to_numpy(),
                labels,
                parts.astype(kind),
                angles.astype("f4"),
                matrix(column("wanted_ids"), wanted, "i8"),
                matrix(column("wanted_scores"), wanted, "i8", NO_SCORE),
            ]
            number += 1
            values = [number, len(parts), *[np.ascontiguousarray(c[order]).tobytes() for c in columns]]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, [pa.int64(), pa.int32(), *[pa.binary()] * 6])], names=FIELDS
            )

        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= size:
                table = pa.Table.from_batches(held)
                yield block(table.slice(0, size))
                held = table.slice(size).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    return rows.mapInArrow(pack, BLOCK)


class Block:
    """One block of vectors as arrays."""

    def __init__(self, row: dict, width: int, wanted: int, prefix: str = ""):
        get, self.n = lambda name: row[prefix + name], row[prefix + "n"]
        self.ids, self.labels = (np.frombuffer(get(name), "i8") for name in ("ids", "labels"))
        kind = f"f{len(get('parts')) // max(1, self.n * width)}" if width else "f8"
        self.parts = np.frombuffer(get("parts"), kind).reshape(self.n, width).astype("f8")
        self.angles = np.frombuffer(get("angles"), "f4").reshape(self.n, -1).astype("f8")
        self.wanted_ids, self.wanted_scores = (np.frombuffer(get(f"wanted_{c}"), "i8").reshape(self.n, wanted) for c in ("ids", "scores"))
        self.lengths = np.linalg.norm(self.parts, axis=1)
        self.starts = np.arange(0, self.n, LEAF)


def score_ranges(anchors: Block, rows: Block) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any vector of each leaf."""
    low, high = np.minimum.reduceat(rows.angles, rows.starts), np.maximum.reduceat(rows.angles, rows.starts)
    nearest, farthest = np.zeros((anchors.n, len(low))), np.full((anchors.n, len(low)), np.pi)
    for own, lo, hi in zip(anchors.angles.T, low.T, high.T):
        own = own[:, None]
        nearest = np.maximum(nearest, np.maximum(lo - own, own - hi))
        farthest = np.minimum(farthest, np.minimum(own + hi, 2 * np.pi - own - lo))
    short, long = np.minimum.reduceat(rows.lengths, rows.starts), np.maximum.reduceat(rows.lengths, rows.starts)
    own, top, bottom = anchors.lengths[:, None], np.cos(nearest), np.cos(np.maximum(nearest, farthest))
    slack = own * long * SLACK + 1
    return own * np.where(bottom < 0, long, short) * bottom - slack, own * np.where(top < 0, short, long) * top + slack


def scores_where(needed: np.ndarray, anchors: Block, rows: Block) -> np.ndarray:
    """Exact scores of anchors with the leaves that they need, NO_SCORE elsewhere."""
    out = np.full((anchors.n, rows.n), NO_SCORE)
    for leaf, start in enumerate(rows.starts):
        of = np.flatnonzero(needed[:, leaf])
        if len(of):
            found = anchors.parts[of] @ rows.parts[start : start + LEAF].T
            out[of, start : start + LEAF] = np.clip(found, -MOST, MOST).astype("i8")
    return out


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the `count` highest allowed scores of each row, ties by smaller id."""
    scores = np.where(allowed, scores, NO_SCORE)
    least = np.partition(scores, -count, axis=1)[:, -count, None] if scores.shape[1] > count else NO_SCORE
    row, column = np.nonzero(allowed & (scores >= least))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[first], column[first]


def positives_of(anchors: Block, rows: Block, count: int) -> Iterator[tuple]:
    """The best vectors of each anchor's own label in one block."""
    alike = (anchors.labels[:, None] == rows.labels) & (anchors.ids[:, None] != rows.ids)
    held = np.add.reduceat(alike, rows.starts, axis=1, dtype="i8")
    low, high = score_ranges(anchors, rows)
    # From the highest lower limit down, the leaf with which `count` vectors are reached sets the least score of interest.
    order = np.argsort(-low, axis=1)
    reached = np.take_along_axis(held, order, axis=1).cumsum(axis=1) >= count
    limit = np.take_along_axis(np.take_along_axis(low, order, axis=1), reached.argmax(axis=1)[:, None], axis=1)
    limit = np.where(reached.any(axis=1)[:, None], limit, -np.inf)
    scores = scores_where((held > 0) & (high >= limit), anchors, rows)
    at, found = best(scores, alike & (scores != NO_SCORE), rows.ids, count)
    yield anchors.ids[at], rows.ids[found], scores[at, found]


def negatives_of(anchors: Block, rows: Block, count: int, least_percent: int) -> Iterator[tuple]:
    """The best vectors of other labels in one block whose scores lie in the window below each positive's."""
    other = anchors.labels[:, None] != rows.labels
    low, high = score_ranges(anchors, rows)
    held = np.logical_or.reduceat(other, rows.starts, axis=1)
    wanted = anchors.wanted_scores
    there = wanted != NO_SCORE
    overlap = [there[:, k, None] & (high >= wanted[:, k, None] * (least_percent / 100) - 1) & (low <= wanted[:, k, None]) for k in range(wanted.shape[1])]
    scores = scores_where(held & np.logical_or.reduce(overlap), anchors, rows)
    for k in range(wanted.shape[1]):
        top = wanted[:, k, None]
        # In whole numbers: least_percent * positive <= 100 * negative.  A quotient rounded up says the same without overflow.
        bottom = -((-top // 100) * least_percent + (-top % 100) * least_percent // 100)
        inside = there[:, k, None] & other & (scores != NO_SCORE) & (scores <= top) & (scores >= bottom)
        at, found = best(scores, inside, rows.ids, count)
        yield anchors.ids[at], anchors.wanted_ids[at, k], wanted[at, k], rows.ids[found], scores[at, found]


def meet(rows: DataFrame, anchors: DataFrame, lanes: int, width: int, wanted: int, compare, schema: str) -> DataFrame:
    """Run `compare` on every block of anchors with every block of vectors."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = batch.slice(row, 1).to_pylist()[0]
                for columns in compare(Block(pair, width, wanted, "anchor_"), Block(pair, width, 0)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    dealt = rows.withColumn("lane", F.pmod(F.xxhash64("block"), F.lit(lanes)))
    copied = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), *[F.col(c).alias(f"anchor_{c}") for c in FIELDS])
    return dealt.join(copied.hint("merge"), "lane").drop("lane").mapInArrow(run, schema)


def first_of(found: DataFrame, group: list[str], score: str, name: str, count: int) -> DataFrame:
    """Add `rank` from 1 by descending score and ascending id, and keep the first `count` of each group."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), name))
    return found.withColumn("rank", rank).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    `vectors` has vec_id, label (a whole number) and embedding; `anchors` says
    which of its rows are anchors.  Components are multiplied by `scale` and
    rounded down.  An anchor's positives are the rows of its label that score
    highest with it.  For each, the rows of other labels follow that score
    highest without passing the positive's score or falling below
    `least_percent` of it.  Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, take no part.  Shorter vectors count as ending in zeros.  Equal
    vectors are rows of their own; other columns are ignored.  Scores are exact
    up to 2**53 and rounded like doubles beyond.  No anchors, or a label of
    its own, gives no rows.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    wide = F.transform("embedding", lambda x: x.cast("double") * scale)
    # floor() gives a long; numbers beyond its range are whole already.
    vector = F.when(F.exists(wide, lambda x: F.abs(x) >= MOST), wide).otherwise(scaled)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    nothing = F.array().cast("array<long>")
    kept = usable.select("vec_id", F.col("label").cast("long").alias("label"), vector.alias("vector"), anchors.alias("anchor"))
    size = kept.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    count, width = size[0], max(1, size[1])

    # A bounded sample: of all rows, only about four times as many as needed get as far as the sort.
    chance = min(1.0, 4 * SAMPLE / max(1, count))
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    sample = kept.where(draw <= int(chance * (1 << 30))).orderBy(draw, "vec_id").limit(SAMPLE).select("vector").collect()
    start = np.zeros((len(sample), width))
    for k, row in enumerate(sample):
        start[k, : len(row[0])] = row[0]
    references = spread_directions(start)

    plain = kept.withColumns({"wanted_ids": nothing, "wanted_scores": nothing})
    blocks = stored(packed(plain.drop("anchor"), width, references, ROWS_IN_BLOCK, 0), "vector-blocks")
    lanes = count // (ROWS_IN_BLOCK * BLOCKS_IN_LANE) + LEAST_LANES
    chosen = plain.where("anchor").drop("anchor")

    own = stored(packed(chosen, width, references, ANCHORS_IN_BLOCK, 0), "anchor-blocks")
    near = meet(blocks, own, lanes, width, 0, lambda a, b: positives_of(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    found = stored(first_of(near, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    wanted = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("found"))
    asked = chosen.drop("wanted_ids", "wanted_scores").join(wanted, F.col("vec_id") == F.col("anchor_id"))
    asked = asked.select("vec_id", "label", "vector", F.col("found.positive_id").alias("wanted_ids"), F.col("found.positive_score").alias("wanted_scores"))
    asked = stored(packed(asked, width, references, ANCHORS_IN_BLOCK, positives), "asked-blocks")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    far = meet(blocks, asked, lanes, width, positives, lambda a, b: negatives_of(a, b, negatives, least_percent), schema)
    ranked = first_of(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
