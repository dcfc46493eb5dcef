"""Approximate aggregates against exact answers, and the forecast against a
brute-force computation and a held-out day."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from farebox.jobs import reports as jobs
from farebox.jobs.models import trips
from farebox.plans import forecast, reports
from farebox.plans.sketches import approx_distinct_routes_monthly
from farebox.functions.timeparts import month_first_day


def test_distinct_routes_within_five_percent(spark, mid_dir):
    fact = trips(spark, mid_dir)
    exact = {r.month: (r.trips, r.routes) for r in
             fact.where(F.col("pickup_ts").isNotNull()).groupBy(month_first_day("pickup_ts").alias("month"))
             .agg(F.count(F.lit(1)).alias("trips"),
                  F.count_distinct(F.struct("pulocationid", "dolocationid")).alias("routes")).collect()}
    got = jobs.approx_distinct_routes_monthly(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        trips_exact, routes_exact = exact[r.month]
        assert r.trips == trips_exact
        assert abs(r.routes_est - routes_exact) <= 0.05 * routes_exact


def test_fare_quantiles_are_values_of_the_group_at_the_right_rank(spark, mid_dir):
    fact = trips(spark, mid_dir).where(F.col("total_amount").isNotNull())
    totals = fact.select("payment_type", F.col("total_amount").cast("double").alias("t")).toPandas()
    for r in jobs.approx_fare_quantiles(spark, mid_dir).collect():
        group = totals[totals.payment_type.isna()] if r.payment_type is None else \
            totals[totals.payment_type == r.payment_type]
        values = sorted(group.t.tolist())
        n = len(values)
        assert r.trips == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_heavy_hitters_meet_the_error_bounds(spark, mid_dir):
    fact = trips(spark, mid_dir)
    exact = fact.groupBy("pulocationid", "dolocationid").count().toPandas()
    n = fact.count()
    e = 0.001 * n
    got = jobs.heavy_hitter_routes(spark, mid_dir).toPandas()
    assert len(got) <= 100
    kth = exact["count"].sort_values(ascending=False).iloc[min(99, len(exact) - 1)]
    merged = got.merge(exact, on=["pulocationid", "dolocationid"], how="left")
    assert ((merged.est_trips - merged["count"]).abs() <= e).all()
    assert (merged["count"] >= kth - 2 * e).all()
    must = exact[exact["count"] > kth + 2 * e]
    listed = set(zip(got.pulocationid, got.dolocationid))
    assert all((a, b) in listed for a, b in zip(must.pulocationid, must.dolocationid))


def _daily(spark, rows):
    return spark.createDataFrame(rows, "pulocationid int, trip_date date, trips bigint")


def test_forecast_matches_brute_force(spark):
    base = dt.date(2024, 3, 1)
    rows = [(z, base + dt.timedelta(days=d), (z * 7 + d * 3) % 11 + 1)
            for z in (1, 2, 3) for d in range(40) if (z + d) % 5 != 0]
    rows.append((None, base + dt.timedelta(days=39), 4))
    as_of = base + dt.timedelta(days=39)
    got = {r.pulocationid: r.forecast_trips for r in forecast.zone_demand_forecast(_daily(spark, rows), as_of).collect()}
    df = pd.DataFrame(rows, columns=["z", "d", "n"])
    target = as_of + dt.timedelta(days=1)
    for z in (1, 2, 3, None):
        sub = df[df.z.isna()] if z is None else df[df.z == z]
        back = sub.d.map(lambda d: (target - d).days)
        trips_back = dict(zip(back, sub.n))
        recent = sum(trips_back.get(d, 0) * 0.5 ** (d / 7) for d in range(1, 41)) / sum(0.5 ** (d / 7) for d in range(1, 41))
        same = sum(trips_back.get(7 * w, 0) * 0.5 ** (w / 2) for w in range(1, 6)) / sum(0.5 ** (w / 2) for w in range(1, 6))
        assert abs(got[z] - (recent + same) / 2) < 1e-9


def test_forecast_reads_old_history_and_covers_every_zone(spark):
    as_of = dt.date(2024, 3, 1)
    old = (2, as_of - dt.timedelta(days=300), 50)
    rows = [(1, as_of, 10), (1, as_of - dt.timedelta(days=301), 1), old]
    got = {r.pulocationid: r for r in forecast.zone_demand_forecast(_daily(spark, rows), as_of).collect()}
    assert set(got) == {1, 2} and got[2].forecast_trips > 0 and got[2].trips_last_7d == 0


def test_distinct_routes_tell_a_missing_pickup_from_a_missing_dropoff(spark):
    day = dt.datetime(2024, 3, 1)
    rows = spark.createDataFrame([(day, None, 5), (day, 5, None), (day, 5, 5)],
                                 "pickup_ts timestamp_ntz, pulocationid int, dolocationid int")
    assert approx_distinct_routes_monthly(rows).first()["routes_est"] == 3


def test_the_forecast_day_does_not_depend_on_the_length_of_history(spark):
    last = dt.date(2024, 6, 30)
    strays = [(1, last + dt.timedelta(days=d), 1) for d in (2, 40, 41, 3000)]
    for days in (30, 730, 5500):
        rows = [(1, last - dt.timedelta(days=d), 500) for d in range(days) if d != 1]
        assert forecast.anchor_date(_daily(spark, rows + strays)) == last


def test_forecast_beats_flat_zero_on_held_out_days(spark, mid_dir):
    """Squared error over a week of held-out days, each forecast from the days before it."""
    daily = reports.daily_zone_demand(trips(spark, mid_dir)).cache()
    anchor = forecast.anchor_date(daily)
    errors, zero_errors = [], []
    for back in range(7):
        held_out = anchor - dt.timedelta(days=back)
        day = F.lit(held_out.isoformat()).cast("date")
        fc = forecast.zone_demand_forecast(daily.where(F.col("trip_date") < day), held_out - dt.timedelta(days=1))
        actual = daily.where(F.col("trip_date") == day).select("pulocationid", "trips")
        joined = fc.join(actual, "pulocationid", "full").fillna(0, ["trips", "forecast_trips"]).toPandas()
        errors.append(((joined.forecast_trips - joined.trips) ** 2).mean())
        zero_errors.append((joined.trips ** 2).mean())
    assert sum(errors) < sum(zero_errors)
