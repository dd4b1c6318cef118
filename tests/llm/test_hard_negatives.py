"""Hard negatives against a plain search over all rows.  All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string, score int"


def plain_search(rows, anchor, kept=5, least_percent=80):
    good = {i: (label, np.floor(np.array(v) * 256)) for i, label, v in rows if None not in (i, label, v) and all(x is not None and np.isfinite(x) for x in v)}
    width = max((len(v) for _, v in good.values()), default=0)
    good = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in good.items()}
    out = []
    for a in filter(anchor, good):
        order = sorted((-int(good[a][1] @ v), i) for i, (_, v) in good.items() if i != a)
        own = [(s, i) for s, i in order if good[i][0] == good[a][0]][:kept]
        for s, p in own:
            far = [(t, i) for t, i in order if good[i][0] != good[a][0] and least_percent * -s <= 100 * -t <= 100 * -s][:kept]
            out += [(a, p, k + 1, i, -s, -t) for k, (t, i) in enumerate(far)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = [(i, i % 4, (centres[i % 6] + 0.3 * draw.normal(size=12)).tolist()) for i in range(900)]
    rows += [(900 + i, i % 3, centres[0].tolist()) for i in range(300)]  # one vector many times, under three labels
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11, [1.0, -2.0], centres[1].tolist()]
    return rows + [(1200 + i, 1, v) for i, v in enumerate(odd)] + [(1300, None, centres[1].tolist()), (1301, 77, centres[1].tolist())]


def found(spark, rows):
    table = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(3)
    return sorted(tuple(row) for row in hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 25 == 0).collect())


def test_equals_a_plain_search(spark, vectors):
    expected = plain_search(vectors, lambda i: i % 25 == 0)
    assert len(expected) > 500
    assert found(spark, vectors) == expected


def test_no_anchor_no_negative_and_no_row(spark, vectors):
    assert found(spark, []) == []
    assert found(spark, [(1, 1, [1.0]), (2, 2, [1.0])]) == []  # no anchor
    assert found(spark, [(25, 1, [1.0]), (2, 2, [1.0])]) == []  # no positive
    assert found(spark, [(25, 1, [1.0]), (2, 1, [1.0])]) == []  # no negative


def test_ranges_hold_all_scores_and_leave_out_leaves(vectors):
    """Vectors in tight groups, as trained ones are: most leaves cannot hold a high score."""
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(10, 32)) * 100
    parts = np.floor(np.repeat(centres, hard_negatives.LEAF * 3, axis=0) + draw.normal(size=(10 * hard_negatives.LEAF * 3, 32)) * 5)
    angles = hard_negatives.angles_to(parts, hard_negatives.spread_directions(parts))
    numbers = np.arange(len(parts))
    row = dict(n=len(parts), ids=numbers.tobytes(), labels=numbers.tobytes(), parts=parts.tobytes(), angles=angles.astype("f4").tobytes(), wanted_ids=b"", wanted_scores=b"")
    block = hard_negatives.Block(row, 32, 0)
    low, high = hard_negatives.score_ranges(block, block)
    scores = parts @ parts.T
    starts = block.starts
    assert (low <= np.minimum.reduceat(scores, starts, axis=1)).all()
    assert (high >= np.maximum.reduceat(scores, starts, axis=1)).all()
    best = np.partition(scores, -6, axis=1)[:, -6, None]
    assert (high < best).mean() > 0.5
