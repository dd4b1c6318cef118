"""Zones as a graph: their rank by trip flows, and the quickest way between them.

The flow rank is PageRank over trips between zones.

Nodes are zone ids used as pickup or drop-off; the edge weight from a pickup
to a drop-off id is its trip count.  The edge list is aggregated first, so
its size is bounded by the number of zone pairs, not by trips.  Each power
iteration is a join and an aggregate; lineage is cut with a reliable
checkpoint every few iterations, and the loop stops when the ranks move less
than the tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.trips import duration_seconds
from farebox.operators.analytics import nearest_rank_percentiles
from farebox.operators.joins import BROADCAST_ROW_LIMIT
from farebox.session import ensure_checkpoint_dir, reliable_checkpoint


def flow_edges(silver: DataFrame) -> DataFrame:
    """(src, dst, weight): trips from pickup id to drop-off id, self-loops included."""
    return silver.groupBy(
        F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-11,
    block: int = 20,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Stationary rank of each node: r = (1 - d)/N + d * (sum of in-flows + dangling mass / N).

    Runs `block` power iterations per Spark job until the ranks move less than
    tol (L1) in one iteration, and raises if they stop getting closer before that.  The rank vector (one
    row per node) is broadcast into the edge join when the node count is
    within broadcast_limit; otherwise both sides are shuffled on the node.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = reliable_checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id int, rank double")
    small = n <= broadcast_limit

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    share = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    # Nodes without out-edges send their whole rank to a null destination: the dangling mass.
    sinks = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti").select(
        F.col("node").alias("src"), F.lit(None).cast(edges.schema["dst"].dataType).alias("dst"), F.lit(1.0).alias("p")
    )
    flows = reliable_checkpoint(share.unionByName(sinks))
    teleport = F.lit((1.0 - damping) / n)
    everyone = Window.partitionBy()  # over one row per node, never over trips

    def step(ranks: DataFrame) -> DataFrame:
        """One power iteration; reads the previous ranks once so chained steps stay linear in plan size."""
        flow = flows.join(side(ranks.select(F.col("node").alias("src"), "r")), "src")
        inflow = flow.groupBy("dst").agg(F.sum(F.col("r") * F.col("p")).alias("_in"))
        full = nodes.join(inflow, nodes["node"] == inflow["dst"], "full_outer")
        dangling = F.sum(F.when(F.col("dst").isNull(), F.col("_in"))).over(everyone)
        spread = F.coalesce(dangling, F.lit(0.0)) / F.lit(float(n))
        new_rank = teleport + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + spread)
        return full.select("node", new_rank.alias("r")).where(F.col("node").isNotNull())

    ranks = reliable_checkpoint(nodes.select("node", F.lit(1.0 / n).alias("r")))
    last = float("inf")
    while True:
        current = ranks
        for _ in range(block - 1):
            current = step(current)
        previous = reliable_checkpoint(current)
        current = reliable_checkpoint(step(previous))
        moved = (
            current.alias("a")
            .join(previous.alias("b"), "node")
            .agg(F.sum(F.abs(F.col("a.r") - F.col("b.r"))).alias("d"))
            .first()["d"]
        )
        ranks = current
        if moved < tol:
            break
        if moved >= last:
            raise RuntimeError(f"ranks do not converge: they still move by {moved:.3g}")
        last = moved
    return ranks.select(F.col("node").cast("int").alias("location_id"), F.col("r").alias("rank"))


def zone_flow_rank(silver: DataFrame) -> DataFrame:
    """Rank of each zone by trip flows; the flows are stored first, so silver is built once."""
    return pagerank(reliable_checkpoint(flow_edges(silver)))


def shortest_paths(edges: DataFrame, source: str, target: str, cost: str) -> DataFrame:
    """Least cost of any chain of edges between two different nodes; costs are whole numbers.

    Each pass joins the chains known so far end to end, so chains of n edges
    take about log n passes.  There is one row per pair of nodes.
    """
    known = reliable_checkpoint(edges.select(source, target, cost).where(F.col(source) != F.col(target)))
    size = None
    while True:
        found = tuple(known.agg(F.count(F.lit(1)), F.sum(cost)).first())
        if found == size:  # no new pair and none cheaper
            return known
        size = found
        onward = known.select(F.col(source).alias("_via"), F.col(target).alias("_end"), F.col(cost).alias("_more"))
        longer = known.join(onward, F.col(target) == F.col("_via")).where(F.col(source) != F.col("_end"))
        longer = longer.select(source, F.col("_end").alias(target), (F.col(cost) + F.col("_more")).alias(cost))
        known = reliable_checkpoint(known.unionByName(longer).groupBy(source, target).agg(F.min(cost).alias(cost)))


def route_time_estimates(trips: DataFrame) -> DataFrame:
    """Minutes between zones that no trip has linked, along the quickest chain of routes that trips have taken.

    A route takes the median time of its trips, by nearest rank.
    """
    ends = ["pickup_location_id", "dropoff_location_id"]
    seconds = trips.where(F.col(ends[0]) != F.col(ends[1])).select(
        F.struct(*ends).alias("route"), duration_seconds(F.col("pickup_at"), F.col("dropoff_at")).alias("seconds")
    )
    medians = nearest_rank_percentiles(seconds, "route", "seconds", {"median": 0.5})
    routes = reliable_checkpoint(medians.select("route.*", F.col("median").alias("seconds")))
    unlinked = shortest_paths(routes, *ends, "seconds").join(routes.select(*ends), ends, "left_anti")
    return unlinked.select(*ends, (F.col("seconds") / 60).alias("estimated_minutes"))
