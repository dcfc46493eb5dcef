"""Hand-computed cases for the semantics that are easy to get wrong.

All rows here are made up for the tests; only the columns a case needs are set.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.exact import round_ratio
from farebox.functions.timeparts import minutes_between, parse_trip_time
from farebox.operators.schema import sync_columns
from farebox.plans import marts, star, zones
from farebox.plans.star import trip_columns
from farebox.schemas import RAW_WITH_SOURCE_SCHEMA


def raw_rows(spark, rows):
    """Landed rows from dicts; unspecified columns are NULL, the file is yellow_a."""
    out = []
    for r in rows:
        vals = {c: None for c in RAW_WITH_SOURCE_SCHEMA.names}
        vals["source_file"] = "yellow_a"
        vals.update(r)
        for money in ("trip_distance", "total_amount", "tip_amount", "fare_amount"):
            if vals.get(money) is not None:
                vals[money] = Decimal(str(vals[money]))
        out.append(tuple(vals[c] for c in RAW_WITH_SOURCE_SCHEMA.names))
    return spark.createDataFrame(out, RAW_WITH_SOURCE_SCHEMA)


def fact_of(spark, rows):
    return trip_columns(star.stage_trips(raw_rows(spark, rows)))


def dims_of(spark, rows):
    return star.dim_date(star.stage_trips(raw_rows(spark, rows)))


def zone_dim(spark, rows):
    return star.dim_zone(spark.createDataFrame(rows, "location_id int, borough string, zone string, service_zone string"))


def test_trip_time_parsing(spark):
    df = spark.createDataFrame([("2024-01-07 10:00:59",), ("2024-01-07T10:00:59",), ("2024-02-30 12:00:00",),
                                ("31/12/2023 23:59",), ("",), ("2024-01-01 24:00:00",), (" 2024-01-07 10:00:59",),
                                (None,)], "t string")
    got = [r.p for r in df.select(parse_trip_time("t").alias("p")).collect()]
    want = dt.datetime(2024, 1, 7, 10, 0, 59)
    assert got == [want, want, None, None, None, None, None, None]


@pytest.mark.parametrize("start,end,minutes", [
    ("2024-01-01 10:00:59", "2024-01-01 10:01:01", 1),
    ("2024-01-01 10:00:00", "2024-01-01 10:00:59", 0),
    ("2024-03-10 01:50:10", "2024-03-10 02:10:05", 20),
    ("2024-01-01 10:05:00", "2024-01-01 10:00:00", -5),
    ("2023-12-31 23:59:59", "2024-01-01 00:00:00", 1),
])
def test_minute_boundaries(spark, start, end, minutes):
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        df = spark.createDataFrame([(start, end)], "a string, b string")
        got = df.select(minutes_between(parse_trip_time("a"), parse_trip_time("b")).alias("m")).first().m
        assert got == minutes
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("num,den,digits,want", [
    (1, 8, 2, 0.13), (-1, 8, 2, -0.13), (5, 2, 0, 3.0), (-5, 2, 0, -3.0), (1, 3, 1, 0.3), (2, 3, 3, 0.667),
    (1, 0, 2, None),
])
def test_round_half_away_from_zero(spark, num, den, digits, want):
    got = spark.range(1).select(round_ratio(F.lit(num), F.lit(den), digits).alias("r")).first().r
    assert got == want


def test_revenue_per_mile_uses_rounded_means(spark):
    rows = [dict(tpep_pickup_datetime="2024-01-02 10:00:00", payment_type=2, total_amount=10, trip_distance=d)
            for d in (0.33, 0.33, 0.34)]
    out = marts.revenue_by_payment(fact_of(spark, rows), star.dim_payment(spark)).first()
    assert (out.avg_fare, out.avg_distance, out.revenue_per_mile) == (10.0, 0.33, 30.3)


def test_card_tips_differ_between_marts(spark):
    zd = zone_dim(spark, [(1, "B", "Zone 1", "S"), (2, "B", "Zone 2", "S")])
    rows = [dict(tpep_pickup_datetime="2024-01-02 10:00:00", payment_type=1, tip_amount=4, total_amount=20,
                 pulocationid=1, dolocationid=2),
            dict(tpep_pickup_datetime="2024-01-02 11:00:00", payment_type=2, tip_amount=2, total_amount=20,
                 pulocationid=1, dolocationid=2)]
    fact = fact_of(spark, rows)
    air = marts.airport_summary(fact, zd).first()
    assert air.avg_credit_card_tip == 2.0 and air.avg_tip == 3.0
    pay = {r.payment_type: r.avg_tip for r in marts.revenue_by_payment(fact, star.dim_payment(spark)).collect()}
    assert pay == {1: 4.0, 2: 0.0}


def test_peak_hours_weights_cells_equally(spark):
    # 2024-01-08 is a Monday, 2024-01-07 a Sunday.
    rows = [dict(tpep_pickup_datetime=f"2024-01-08 09:0{i}:00", total_amount=10) for i in range(3)]
    rows.append(dict(tpep_pickup_datetime="2024-01-07 09:30:00", total_amount=30))
    out = marts.peak_hours(fact_of(spark, rows), dims_of(spark, rows)).first()
    assert (out.avg_fare, out.weekday_avg_fare, out.weekend_avg_fare, out.total_trips) == (20.0, 10.0, 30.0, 4)


def test_daily_changes_count_rows_not_days(spark):
    rows = [dict(tpep_pickup_datetime="2024-01-01 08:00:00", total_amount=1)] * 10
    rows += [dict(tpep_pickup_datetime="2024-01-03 08:00:00", total_amount=1)] * 15
    out = marts.daily_summary(fact_of(spark, rows), dims_of(spark, rows)).collect()
    second = out[1]
    assert (second.prev_day_trips, second.trips_dod_change_pct, second.trips_7day_avg) == (10, 50.0, 13.0)


def test_zone_labels_merge_ids(spark):
    zd = zone_dim(spark, [(1, "B", "Same", "S"), (2, "B", "Same", "S")])
    rows = [dict(tpep_pickup_datetime="2024-01-02 10:00:00", pulocationid=1, dolocationid=1, total_amount=5),
            dict(tpep_pickup_datetime="2024-01-02 11:00:00", pulocationid=2, dolocationid=2, total_amount=5)]
    out = marts.top_zones(fact_of(spark, rows), zd).collect()
    assert len(out) == 1 and out[0].avg_daily_trips == 2.0 and out[0].unique_destinations == 2


def test_unparsable_pickup_forms_null_month(spark):
    rows = [dict(tpep_pickup_datetime="bad", total_amount=5)]
    out = marts.monthly_trends(fact_of(spark, rows)).collect()
    assert len(out) == 1 and out[0].month is None and out[0].avg_daily_trips is None
    dates = dims_of(spark, rows).collect()
    assert len(dates) == 1 and dates[0].date_id is None and dates[0].is_weekend is False


def test_calendar_names(spark):
    rows = [dict(tpep_pickup_datetime="2024-01-07 10:00:00", total_amount=5),
            dict(tpep_pickup_datetime="2024-12-30 10:00:00", total_amount=5)]
    d = {r.date_id: r for r in dims_of(spark, rows).collect()}
    sun = d[dt.date(2024, 1, 7)]
    assert (sun.day_of_week, sun.is_weekend, sun.day_name, sun.month_name) == (0, True, "Sun", "Jan")
    assert d[dt.date(2024, 12, 30)].week_of_year == 1
    m = marts.monthly_trends(fact_of(spark, rows)).first()
    assert (m.month_name, m.year_month) == ("January", "2024-01")


def test_airport_labels(spark):
    zd = zone_dim(spark, [(1, "Q", "LaGuardia Airport", "A"), (2, "Q", "JFK Airport", "A"),
                          (3, "N", "Newark Avenue", "S"), (4, "N", "Zone 9", "S")])
    rows = [dict(tpep_pickup_datetime="2024-01-02 10:00:00", pulocationid=1, dolocationid=2, total_amount=5),
            dict(tpep_pickup_datetime="2024-01-02 10:00:00", pulocationid=3, dolocationid=4, total_amount=5)]
    got = {(r.trip_type, r.airport_name) for r in marts.airport_summary(fact_of(spark, rows), zd).collect()}
    assert got == {("Airport Trip", "JFK"), ("Non-Airport Trip", "Newark")}


def test_fare_band_edges(spark):
    totals = [-0.01, None, 0, 9.99, 10, 39.99, 40]
    rows = [dict(tpep_pickup_datetime="2024-01-02 10:00:00", total_amount=t) for t in totals]
    got = {r.fare_bin_order: r.trip_count for r in marts.fare_bins(fact_of(spark, rows)).collect()}
    assert got == {1: 2, 2: 1, 4: 1, 5: 1}


def test_route_threshold_and_shares(spark):
    zd = zone_dim(spark, [(1, "B", "A", "S"), (2, "B", "C", "S"), (3, "B", "D", "S")])
    rows = [dict(tpep_pickup_datetime="2024-01-02 10:00:00", pulocationid=1, dolocationid=2, total_amount=5)] * 9
    rows += [dict(tpep_pickup_datetime="2024-01-02 10:00:00", pulocationid=1, dolocationid=3, total_amount=5)] * 10
    out = marts.top_routes(fact_of(spark, rows), zd).collect()
    assert len(out) == 1 and out[0].trip_count == 10 and out[0].pct_of_total_trips == 100.0


def test_peak_flag_uses_interpolated_percentile(spark):
    rows = []
    for hour, n in ((1, 1), (2, 2), (3, 3), (4, 10)):
        rows += [dict(tpep_pickup_datetime=f"2024-01-08 0{hour}:00:00", total_amount=1)] * n
    out = {r.pickup_hour: r.is_peak_hour for r in marts.peak_hours(fact_of(spark, rows), dims_of(spark, rows)).collect()}
    assert out == {1: False, 2: False, 3: False, 4: True}


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, x string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "id int, x string")
    assert sorted(zones.upsert_by_key(target, batch, "id").collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_sync_columns_follows_the_batch(spark):
    target = spark.createDataFrame([(1, "x")], "id int, X string")
    batch = spark.createDataFrame([(2, 1.5)], "ID bigint, y double")
    out = sync_columns(target, batch)
    assert out.columns == ["id", "y"]
    assert sorted(out.collect(), key=lambda r: r.id) == [(1, None), (2, 1.5)]


def test_latest_update_wins_with_ties_broken_by_labels(spark):
    t = dt.datetime(2024, 1, 1)
    updates = spark.createDataFrame(
        [(5, "B", "Alpha", "S", t), (5, "B", "Beta", "S", t), (5, "B", None, "S", t),
         (6, "B", "Old", "S", t), (6, "B", "New", "S", t + dt.timedelta(hours=1))],
        "location_id int, borough string, zone string, service_zone string, updated_at timestamp")
    got = {r.location_id: r.zone for r in zones.latest_updates(updates).collect()}
    assert got == {5: "Beta", 6: "New"}
