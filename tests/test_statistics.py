"""Statistical queries against brute-force computations on the collected silver rows."""

import math

import numpy as np
import pandas as pd

from farebox.plans import jobs
from farebox.operators.graph import pagerank


def silver_frame(spark, source):
    return jobs.TripSources.open(spark, source).silver.toPandas()


def test_quantiles_distinct_percentiles_and_fit(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    pdf = silver_frame(spark, source)
    groups = dict(tuple(pdf.groupby("pickup_borough")))

    for r in jobs.approx_fare_quantiles(spark, source).collect():
        values = np.sort(groups[r.pickup_borough]["total_amount"].to_numpy())
        n = len(values)
        assert r.trip_count == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            ranks = np.nonzero(values == got)[0] + 1
            assert ranks.size > 0
            assert min(abs(ranks - exact_rank)) <= 0.01 * n + 1

    for r in jobs.approx_distinct_routes(spark, source).collect():
        g = groups[r.pickup_borough]
        exact = len(set(zip(g.pickup_location_id, g.dropoff_location_id)))
        assert abs(r.routes - exact) <= 0.05 * exact
        assert r.exact_trip_count == len(g)

    for r in jobs.trip_duration_percentiles(spark, source).collect():
        values = np.sort(groups[r.pickup_borough]["trip_duration_minutes"].to_numpy())
        n = len(values)
        assert r.p50 == values[math.ceil(0.5 * n) - 1]
        assert r.p90 == values[math.ceil(0.9 * n) - 1]

    fit = jobs.fare_distance_fit(spark, source).first()
    slope, intercept = np.polyfit(pdf.trip_distance, pdf.fare_amount, 1)
    assert fit.n == len(pdf)
    assert math.isclose(fit.slope, slope, rel_tol=1e-6)
    assert math.isclose(fit.intercept, intercept, rel_tol=1e-6, abs_tol=1e-9)
    r2 = np.corrcoef(pdf.trip_distance, pdf.fare_amount)[0, 1] ** 2
    assert math.isclose(fit.r2, r2, rel_tol=1e-6)


def test_stratified_sample_size(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    counts = jobs.TripSources.open(spark, source).silver.groupBy("pickup_borough").count().collect()
    sample = {r.pickup_borough: r["count"] for r in jobs.stratified_trip_sample(spark, source)
              .groupBy("pickup_borough").count().collect()}
    for r in counts:
        n = r["count"]
        got = sample.get(r.pickup_borough, 0)
        assert abs(got - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_pagerank_matches_power_iteration(spark):
    # A small made-up flow graph with a self-loop and a zone that only receives trips.
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 2.0), (3, 3, 1.0), (3, 4, 1.0), (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r.location_id: r.rank for r in pagerank(df).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0.0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-9)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_duplicate_groups_match_pandas(spark, data_dir):
    source = f"{data_dir}/odd"
    typed = jobs.required_fields(spark, source).toPandas()
    key = ["vendor_id", "pickup_at", "dropoff_at", "pickup_location_id", "dropoff_location_id", "trip_distance",
           "fare_amount"]
    compared = sorted(["passenger_count", "rate_code_id", "store_and_fwd_flag", "payment_type", "extra", "mta_tax",
                       "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge",
                       "airport_fee"])
    expected = {}
    for _, g in typed.groupby(key, dropna=False):
        if len(g) < 2:
            continue
        differing = [c for c in compared if g[c].astype(object).where(g[c].notna(), None).nunique(dropna=False) > 1]
        expected[int(g.id.min())] = (int(g.id.max()), len(g), differing)
    got = {r.kept_id: (r.max_id, r.row_count, list(r.differing_columns))
           for r in jobs.duplicate_trip_groups(spark, source).collect()}
    assert got == expected


def test_reasons_rejects_and_loads_agree(spark, data_dir):
    source = f"{data_dir}/odd"
    counts = {r.reason: r.trips for r in jobs.removal_reason_counts(spark, source).collect()}
    removed = sum(v for k, v in counts.items() if k not in ("raw", "valid"))
    assert counts["raw"] == counts["valid"] + removed
    rejects = pd.DataFrame(jobs.trip_rejects(spark, source).collect(), columns=["id", "reason", "kept_id"])
    assert len(rejects) == removed
    silver_ids = {r.id for r in jobs.zone_enrichment(spark, source).select("id").distinct().collect()}
    assert counts["valid"] == len(silver_ids)
    assert not (set(rejects.id) & silver_ids)
    by_load = jobs.quality_by_load(spark, source).collect()
    assert sum(r.silver_trips for r in by_load) == counts["valid"]


def test_models_beat_their_baselines(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    duration = {r.metric: r.value for r in jobs.trip_duration_model(spark, source).collect()}
    assert duration["test_rows"] > 0 and duration["mae"] < duration["baseline_mae"]
    tip = {r.metric: r.value for r in jobs.tip_given_model(spark, source).collect()}
    assert tip["test_rows"] > 0 and tip["auc"] >= 0.5


def test_zone_flow_rank_matches_power_iteration_on_trips(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    pdf = silver_frame(spark, source)
    edges = pdf.groupby(["pickup_location_id", "dropoff_location_id"]).size()
    nodes = sorted(set(pdf.pickup_location_id) | set(pdf.dropoff_location_id))
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (s, d), w in edges.items():
        m[idx[d], idx[s]] += w
        out[idx[s]] += w
    m = m / np.where(out > 0, out, 1.0)
    sinks = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + r[sinks].sum() / n)
    got = {row.location_id: row.rank for row in jobs.zone_flow_rank(spark, source).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert math.isclose(got[v], r[idx[v]], rel_tol=1e-8, abs_tol=1e-12)
