"""Surges and changes of demand on made-up series whose answer is known."""

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest

from farebox.operators.demand import demand_change_points, demand_surges, level_starts
from farebox.plans import jobs

FIRST = date(2023, 1, 1)
SCHEMA = "pickup_location_id int, pickup_date date, pickup_hour int, trip_count bigint"


def test_surges_span_short_lulls(spark):
    quiet = [(1, FIRST + timedelta(days=d), h, 1) for d in range(1, 30) for h in range(24)]
    busy = [(1, FIRST, h, 9) for h in (1, 3, 6, 10, 23)] + [(1, FIRST + timedelta(days=30), 0, 9), (2, FIRST, 2, 2)]
    found = demand_surges(spark.createDataFrame(quiet + busy, SCHEMA)).orderBy("surge_start").collect()
    assert [(r.surge_start.day, r.surge_start.hour, r.surge_end.hour, r.busy_hours, r.trip_count) for r in found] == [
        (1, 1, 7, 3, 27), (1, 10, 11, 1, 9), (1, 23, 0, 1, 9), (31, 0, 1, 1, 9)
    ]
    assert demand_surges(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_cuts_are_the_best_of_all():
    def loss(counts, cuts, price):
        parts = np.split(counts, cuts)
        return price * len(cuts) - sum(p.sum() * np.log(max(p.sum(), 1) / len(p)) for p in parts)

    for seed in range(20):
        random = np.random.default_rng(seed)
        counts = random.poisson(np.repeat(random.choice([0, 3, 9], 4), 6)).astype(float)
        scatter = ((counts[7:] - counts[:-7]) ** 2).mean() / (2 * max(counts.mean(), 1e-9))
        ways = [c for k in range(5) for c in combinations(range(1, 24), k) if min(np.diff([0, *c, 24])) >= 4]
        price = 6 * max(1.0, scatter) / 2
        found = level_starts(counts, least_days=4, least_gain=6)
        assert loss(counts, found[1:], price) == pytest.approx(min(loss(counts, c, price) for c in ways))


def test_planted_changes_are_found_and_level_zones_have_none(spark):
    random = np.random.default_rng(8)
    weekday = 1 + 0.3 * np.sin(np.arange(365) * 2 * np.pi / 7)
    rates = {zone: np.full(365, 5.0 + zone) for zone in range(40)}
    rates[100] = np.repeat([20.0, 40.0, 20.0], [120, 100, 145])
    rates[101] = np.repeat([0.0, 6.0], [200, 165])
    rows = [(z, FIRST + timedelta(days=d), 12, int(n)) for z, rate in rates.items() for d, n in enumerate(random.poisson(rate * weekday)) if n]
    stray = [(7, date(2008, 1, 1), 1, 10_000), (7, date(2024, 1, 1), 1, 10_000)]
    found = demand_change_points(spark.createDataFrame(rows + stray, SCHEMA), FIRST, date(2023, 12, 31)).collect()
    changes = sorted((r.pickup_location_id, (r.change_date - FIRST).days) for r in found)
    assert [zone for zone, _ in changes] == [100, 100, 101]
    assert [day for _, day in changes] == pytest.approx([120, 220, 200], abs=4)
    later = next(r for r in found if r.pickup_location_id == 101)
    assert later.daily_trips_before < 0.2 and later.daily_trips_after == pytest.approx(6, rel=0.1)


def test_changes_on_whole_tables(spark, data_dir):
    for r in jobs.demand_change_points(spark, f"{data_dir}/sf0.01").collect():
        assert FIRST < r.change_date <= date(2023, 12, 31) and r.daily_trips_before != r.daily_trips_after
