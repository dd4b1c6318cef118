"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id that occurs in `links` (columns a and b).

    Each pass gives an id the smallest label among its neighbours and then that
    label's own label, so a chain of n links takes about log n passes.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels")
    while True:
        far = labels.select(F.col("a").alias("b"), F.col("label").alias("_near"))
        near = both.join(far, "b").groupBy("a").agg(F.min("_near").alias("_near"))
        smaller = labels.join(near, "a").select("a", F.col("label").alias("_old"), F.least("label", "_near").alias("_new"))
        jump = labels.select(F.col("a").alias("_new"), F.col("label").alias("_jump"))
        following = stored(
            smaller.join(jump, "_new").select("a", F.least("_new", "_jump").alias("label"), (F.least("_new", "_jump") < F.col("_old")).alias("_moved")),
            "labels",
        )
        labels = following.select("a", "label")
        if following.where("_moved").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))
