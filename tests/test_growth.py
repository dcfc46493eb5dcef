"""Figures that grow load by load, empty cabs, and what each mart leaves out."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from bisect import bisect_left, bisect_right
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from farebox.jobs import models
from farebox.jobs.pipeline import fact_layouts, fact_sums
from farebox.operators.ids import number_rows
from farebox.plans import cabs, corrections, months, reconcile, star
from farebox.schemas import FACT_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from farebox.session import LastingTables, Warehouse
from tests.compare import assert_same_rows, duck, duck_rows

START = dt.datetime(2024, 1, 31, 20)


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_reasons_equal_the_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(models.reconcile_marts(spark, folder), duck(folder), reconcile.RECONCILE_MARTS_SQL)


def test_counted_trips_are_those_of_the_marts(spark, small_dir):
    rows = models.reconcile_marts(spark, small_dir).collect()
    staged = models.stage_trips(spark, small_dir).count()
    for name in {r.table_name for r in rows}:
        mart = getattr(models, name)(spark, small_dir)
        total = next(c for c in ("total_trips", "trip_count") if c in mart.columns)
        assert sum(r.trips for r in rows if r.table_name == name) == staged
        assert sum(r.trips for r in rows if r.table_name == name and r.reason == "counted") == (
            mart.agg(F.sum(total)).first()[0] or 0), name


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_month_figures_stay_close_to_the_exact_ones(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = {(r.run_id, r.month): r for r in models.month_figures_by_load(spark, folder).collect()}
    _, expected = duck_rows(duck(folder), months.EXACT_MONTH_FIGURES_SQL)
    assert len(found) == len(expected) > 0
    for run, month, new, trips, revenue, routes, totals in expected:
        r = found[run, month]
        assert (r.new_trips, r.trips, r.revenue) == (new, trips, revenue)
        assert abs(r.routes_est - routes) <= 0.05 * routes
        if not totals:
            assert r.median_total_est is None
            continue
        ranks = [float(t) for t in totals]
        assert bisect_left(ranks, r.median_total_est) <= 0.51 * len(ranks)
        assert len(ranks) - bisect_right(ranks, r.median_total_est) <= 0.51 * len(ranks)


def test_a_repeated_run_counts_no_load_twice(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="farebox-months-")
    whole = sorted(map(str, models.month_figures_by_load(spark, small_dir, folder).collect()))
    tables = LastingTables(spark, folder)
    tables.write(tables.read("month_summaries").where("run_id % 2 = 0"), "month_summaries")  # the other loads are still to come
    for _ in range(2):
        assert sorted(map(str, models.month_figures_by_load(spark, small_dir, folder).collect())) == whole


def by_hand(trips: list[tuple], wait: int) -> dict:
    """The rule followed event by event, with a queue of cabs for each zone."""
    events = []
    for pickup, dropoff, start, end in trips:
        if pickup and dropoff and dropoff > pickup and start is not None and end is not None:
            events += [(pickup, 1, start), (dropoff, 0, end)]
    waiting, found = {}, Counter()
    for at, is_pickup, zone in sorted(events):
        queue, hour = waiting.setdefault(zone, deque()), at.replace(minute=0, second=0)
        while queue and queue[0] < at - dt.timedelta(minutes=wait):
            queue.popleft()
        if not is_pickup:
            queue.append(at)
            found[zone, hour, "dropoffs"] += 1
            found[zone, hour, "left_empty"] += 1
            continue
        found[zone, hour, "pickups"] += 1
        if queue:
            found[zone, queue.popleft().replace(minute=0, second=0), "left_empty"] -= 1
        else:
            found[zone, hour, "came_empty"] += 1
    return {(zone, hour): tuple(found[zone, hour, c] for c in ("pickups", "came_empty", "dropoffs", "left_empty"))
            for zone, hour, _ in found}


@pytest.mark.parametrize("wait,every", [(30, 60), (30, 1), (60, 600), (0, 300)])
def test_empty_cabs_equal_a_queue_of_cabs(spark, wait, every):
    rng = random.Random(wait + every)
    trips = []
    for _ in range(1_500):
        pickup = START + dt.timedelta(seconds=rng.randrange(0, 36_000, every))
        trips.append((pickup, pickup + dt.timedelta(seconds=rng.randrange(-every, 5_400, every)),
                      rng.choice([1, 1, 1, 2, 3, None]), rng.choice([1, 1, 2, 3, 999])))
    trips += [(None, START, 1, 1), (START, None, 1, 1)]
    # A quiet zone: a cab leaves days before the next passenger comes.
    trips += [(START, START + dt.timedelta(hours=1), 7, 8), (START + dt.timedelta(days=3), START + dt.timedelta(days=4), 8, 7)]
    df = spark.createDataFrame(trips, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pulocationid int, dolocationid int")
    rows = cabs.empty_cab_moves(df, wait).collect()
    assert {(r.zone_id, r.hour_start): tuple(r)[2:] for r in rows} == by_hand(trips, wait)
    assert cabs.empty_cab_moves(df.limit(0), wait).isEmpty()


def test_empty_cabs_of_the_landed_trips(spark, mid_dir):
    rows = models.empty_cab_moves(spark, mid_dir).collect()
    trips = models.star.trip_columns(models.files.dedupe_trips(models.landed(spark, mid_dir))).select(
        "pickup_ts", "dropoff_ts", "pulocationid", "dolocationid")
    assert {(r.zone_id, r.hour_start): tuple(r)[2:] for r in rows} == by_hand([tuple(r) for r in trips.collect()], 30)


def test_stored_sums_grow_with_zones_and_hours_not_with_trips(spark):
    # Made-up trips: 10 pickup and 10 dropoff zones in each of 5 hours.
    trips = spark.range(500).selectExpr(
        "CAST(id % 10 AS int) AS pulocationid", "CAST(id DIV 10 % 10 AS int) AS dolocationid",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, CAST(id DIV 100 AS int)) AS pickup_ts", "1 AS payment_type",
        "CAST(5 AS decimal(12,2)) AS total_amount", "CAST(1 AS decimal(12,2)) AS tip_amount",
        "CAST(2 AS decimal(12,2)) AS trip_distance", "CAST(9 AS bigint) AS trip_duration_min").selectExpr(
        "*", "to_date(pickup_ts) AS trip_date", "hour(pickup_ts) AS pickup_hour")
    cells = {name: df.count() for name, df in fact_sums(trips).items()}
    assert cells == {"place_sums": 50, "route_sums": 100, "dropoff_sums": 10, "fare_sums": 1}


def test_only_raw_columns_are_sorted_to_number_trips(spark, small_dir, monkeypatch):
    sorted_columns = []

    def number(rows, order, **kwargs):
        sorted_columns.extend(rows.columns)
        return number_rows(rows, order, **kwargs)

    monkeypatch.setattr(star, "number_rows", number)
    fact = star.fact_full(star.stage_trips(models.landed(spark, small_dir)))
    assert fact.columns == FACT_COLUMNS
    assert sorted(sorted_columns) == sorted([*RAW_COLUMNS, "pickup_ts"])


def test_one_comparison_finds_trips_that_left_and_joined(spark):
    # Made-up trips, told apart by their vendor.
    def rows(*vendors):
        return spark.createDataFrame([{"vendorid": v, "tpep_pickup_datetime": "2024-01-01 10:00:00"} for v in vendors], RAW_SCHEMA)

    changes = corrections.copy_changes(rows(1, 1, 1, 2, 3), rows(1, 2, 4, 4))
    assert {(r.vendorid, r.copies) for r in changes.collect()} == {(1, 2), (3, 1), (4, -2)}


def test_sums_by_place_hold_only_what_marts_read(spark):
    assert sorted(fact_layouts()[1]["place_sums"].names) == sorted([
        "trip_date", "pickup_hour", "pulocationid", "trips", "s_amt", "c_amt", "min_amt", "max_amt", "s_dist", "c_dist",
        "s_dur", "c_dur", "s_tip", "c_tip"])


def test_trips_are_only_counted_by_hour_to_reconcile_marts(spark, small_dir, monkeypatch):
    written, write = [], Warehouse.write

    def noted(self, df, table, *args, **kwargs):
        written.append(df.columns)
        return write(self, df, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", noted)
    models.reconcile_marts(spark, small_dir)
    assert [c for c in written if "pickup_hour" in c] == [["trip_date", "pickup_hour", "pulocationid", "trips"]]
