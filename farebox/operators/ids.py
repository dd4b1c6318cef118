"""Dense sequential ids in a global order, without moving all rows to one task.

Rows are range-partitioned and sorted on the order columns, tagged with
their partition and position, and written once to the shared checkpoint
folder.  Partition sizes are counted from that stored copy (one row per
partition), turned into offsets by a running sum and broadcast back, so the
offsets always describe exactly the rows they are added to.  Range
boundaries are sampled, and two separately planned exchanges may sample
different boundaries; materialising the tagged rows once removes that risk
and cuts the lineage for recovery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import reliable_checkpoint


def sequential_ids(df: DataFrame, order: list[str | Column], name: str = "id", start: int | Column = 1) -> DataFrame:
    """Add `name` = start, start + 1, ... following `order`, which must be a unique key."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id puts the partition index in the upper bits and the row position below.
    tagged = reliable_checkpoint(
        ordered.withColumns(
            {
                "_part": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id()
                - F.shiftleft(F.spark_partition_id().cast("bigint"), 33),
            }
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    joined = tagged.join(F.broadcast(offsets), "_part")
    first = start if isinstance(start, Column) else F.lit(start)
    ids = (first + F.col("_offset") + F.col("_position")).cast("bigint")
    return joined.withColumn(name, ids).drop("_part", "_position", "_offset")
