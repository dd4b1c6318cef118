"""Place documents in shards by a weighted hash tree of regions, racks and shards.

Every shard draws an exponential number from the document's key, scaled by
the shard's weight; a rack's draw is the lowest draw of its shards and a
region's the lowest of its racks.  The lowest of several exponential draws is
itself exponential with the summed weight, so at each level a document goes
down each branch in proportion to the weight below it.  Since a branch's draw
comes from what is below it, a change of weight moves documents only into or
out of the subtrees whose weights changed, and a new shard takes documents
only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import ranked_in_groups

# region -> rack -> shard -> weight
Tree = Mapping[int, Mapping[int, Mapping[int, float]]]


def even_tree(shards: int, regions: int = 2, racks: int = 2) -> Tree:
    """Equal weights; shard s hangs in the same region and rack however many shards there are."""
    tree: dict[int, dict[int, dict[int, float]]] = {}
    for s in range(shards):
        tree.setdefault(s % regions, {}).setdefault(s // regions % racks, {})[s] = 1.0
    return tree


def _lowest(draws: list[Column]) -> Column:
    return F.least(*draws) if len(draws) > 1 else draws[0]


def place(key: Column, tree: Tree) -> Column:
    """Struct (draw, region, rack, shard) of the shard that a key belongs to; a null key is a key like any other."""

    def leaf(region: int, rack: int, shard: int, weight: float) -> Column:
        # 53 bits of the hash as a number above 0 and at most 1
        unit = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + 1) / F.lit(float(2**53))
        return F.struct(
            (-F.log(unit) / F.lit(float(weight))).alias("draw"),
            F.lit(region).alias("region"),
            F.lit(rack).alias("rack"),
            F.lit(shard).alias("shard"),
        )

    regions = []
    for region, racks in tree.items():
        below = [
            _lowest([leaf(region, rack, s, w) for s, w in shards.items() if w > 0])
            for rack, shards in racks.items()
            if any(w > 0 for w in shards.values())
        ]
        if below:
            regions.append(_lowest(below))
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    return _lowest(regions)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: its shard, its place there, and its shard if there were one more.

    Null texts count as empty, repeated rows are placed alike and get slots of
    their own, an empty table gives no rows; columns other than doc_id and text are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        place(F.col("doc_id"), even_tree(shards)).alias("_now"),
        place(F.col("doc_id"), even_tree(shards + 1)).alias("_grown"),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        F.col("_now.region").alias("region"),
        F.col("_now.rack").alias("rack"),
        F.col("_now.shard").alias("shard"),
        F.col("_grown.shard").alias("grown_shard"),
    )
    return ranked_in_groups(placed, "shard", ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack"
    )
