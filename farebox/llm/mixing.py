"""Mix sources to target weights by systematic sampling.

Each source has a target number of words.  All its documents share one rate
of expected copies, target over source size.  Documents of a source are laid
out in order of size, their expected copies are summed up along the way, one
offset is added, and a document is emitted once for every whole number that
its stretch of the sum passes.  Ordering by size keeps the words taken within
about one document of the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import ranked_in_groups, stored, word_count


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Sources with their target words: columns source, position, source_size, target.

    `sizes` has columns source and size.  Sources in code point order, null
    last, take the weights in turn and divide `share` times all words by
    weight.  No target passes `most` times its source's size; what is cut off
    goes to the others by weight until no target is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = ranked_in_groups(
        totals.withColumns({"_all": F.lit(0), "_null": F.col("source").isNull()}), "_all", ["_null", "source"], "position"
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    sources = stored(
        numbered.select("source", "position", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("_most")),
        "sources",
    )
    budget = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0  # words per unit of weight; each pass caps at least one more source, or ends
    while True:
        capped = F.col("_most") <= F.col("weight") * level
        used, free = sources.agg(
            F.sum(F.when(capped, F.col("_most"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if not free or (new := (budget - (used or 0.0)) / free) <= level:
            break
        level = new
    return sources.select(
        "source", "position", "source_size", F.least("_most", F.col("weight") * level).alias("target")
    )


def with_copies(sized: DataFrame, key: str = "doc_id", seed: int = 17, **weighting) -> DataFrame:
    """Add source_size, target, copies and taken (copies times size) to rows that have `key`, source and size.

    Reruns agree.  Rows that repeat are sampled one by one.
    """
    targets = source_targets(sized.select("source", "size"), **weighting).withColumnRenamed("source", "_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ranked = ranked_in_groups(joined.withColumn("_tie", F.xxhash64(key)), "position", ["size", "_tie", key], "_rank")
    # The same offset in every run, evenly spread over sources.
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)

    def passed(rows):
        return F.floor(rows * rate + offset)

    return (
        ranked.withColumn("copies", passed(F.col("_rank") + 1) - passed(F.col("_rank")))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .drop("_rank", "_tie", "position")
    )


def mix_report(docs: DataFrame, **weighting) -> DataFrame:
    """One row per document: how many of its words the mix takes, with its source's size and target.

    Null texts have size 0, a null source is a source of its own, an empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return with_copies(sized, **weighting).select("doc_id", "size", "source_size", "target", "taken", "copies")


def mix_documents(docs: DataFrame, **weighting) -> DataFrame:
    """The mixed corpus: each document's row, unchanged, as often as the sampling emits it."""
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    emitted = with_copies(rows, **weighting).where("copies > 0")
    return emitted.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")
