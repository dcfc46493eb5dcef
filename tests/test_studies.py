"""Trips under way and expected fares."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from farebox.jobs import models
from farebox.plans import durations, fares, fleet, refunds
from farebox.session import LastingTables, scratch_path
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_trips_under_way_equal_the_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(models.trips_under_way_hourly(spark, folder), duck(folder), fleet.TRIPS_UNDER_WAY_HOURLY_SQL, tol=1e-9)


def test_trips_under_way_by_hand(spark):
    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(f"2024-{text}")

    trips = [(at("01-31 23:30:00"), at("02-01 02:00:00")),  # over midnight, ends with an hour
             (at("01-31 23:45:00"), at("02-01 00:15:00")), (at("02-01 00:15:00"), at("02-01 00:30:00")),
             (at("05-01 10:00:00"), at("05-03 10:00:00")),  # two days without any other event
             (at("05-01 10:00:00"), at("05-01 10:00:00")), (None, at("05-01 10:00:00"))]
    rows = fleet.trips_under_way_hourly(spark.createDataFrame(trips, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz")).collect()
    found = {r.hour_start: (r.trips, r.peak_trips, r.mean_trips) for r in rows}
    assert len(rows) == 3 + 48
    assert found[at("01-31 23:00:00")] == (2, 2, 0.75)
    assert found[at("02-01 00:00:00")] == (3, 2, 1.5)
    assert found[at("02-01 01:00:00")] == found[at("05-02 04:00:00")] == (1, 1, 1.0)


def test_wrong_charges_do_not_bend_the_expected_fare(spark):
    def fare(code: int | None, miles: int, minutes: int) -> float:
        return 70.0 if code == 2 else 3 + 2.5 * miles + 0.5 * minutes

    rows = [(k, code, float(k % 13), float(k % 17 + k % 5), fare(code, k % 13, k % 17 + k % 5) + (500 if k % 10 == 0 else 0))
            for k, code in enumerate([None, 1, 2] * 200)] + [(9999, 77, 1e6, 1e5, 8.0)]
    trips = spark.createDataFrame(rows, "trip_id long, ratecodeid int, miles double, minutes double, fare_amount double")
    lines = fares.fit_lines(trips, LastingTables(spark, scratch_path(spark, "fares")))
    for r in fares.expected(trips, lines).where("trip_id < 9999").collect():
        assert r.expected_fare == pytest.approx(fare(r.ratecodeid, r.miles, r.minutes), abs=0.3)
    nothing = fares.fit_lines(trips.limit(0), LastingTables(spark, scratch_path(spark, "fares")))
    assert {r.expected_fare for r in fares.expected(trips, nothing).collect()} == {0.0}


def test_held_out_fares_are_expected_closely(spark, small_dir):
    rows = models.expected_fare_audit(spark, small_dir).collect()
    held = [float(r.fare_amount) for r in rows if r.trip_id % models.HELD_OUT == 0]
    middle = statistics.median(float(r.fare_amount) for r in rows if r.trip_id % models.HELD_OUT)
    errors = [abs(float(r.fare_amount) - r.expected_fare) for r in rows if r.trip_id % models.HELD_OUT == 0]
    assert statistics.median(errors) <= statistics.median(abs(f - middle) for f in held) / 4


def test_refunds_by_hand(spark):
    def trip(trip_id: int, total: str | None, vendor: int | None = 2, dropoff: str | None = "b") -> tuple:
        return trip_id, None, total, vendor, "a", dropoff, 1, 2, "3.00"

    rows = [trip(1, "5.00"), trip(2, "-5.00"), trip(3, "5.00"), trip(4, "-5.00"), trip(5, "-5.00"),  # one refund too many
            trip(6, "-5.00", vendor=None), trip(7, "5.00", vendor=None), trip(8, "-5.00", dropoff=None), trip(9, "5.00", dropoff="B"),
            trip(10, "0.00"), trip(11, None), trip(12, "-4.00")]
    names = "trip_id trip_date total_amount vendorid tpep_pickup_datetime tpep_dropoff_datetime pulocationid dolocationid trip_distance"
    text = spark.createDataFrame(rows, "trip_id long, trip_date date, total_amount string, vendorid int, tpep_pickup_datetime string, "
                                 "tpep_dropoff_datetime string, pulocationid int, dolocationid int, trip_distance string")
    fact = text.withColumns({c: text[c].cast("decimal(12,2)") for c in ("total_amount", "trip_distance")}).select(*names.split())
    pairs = refunds.pair_refunds(fact)
    assert {r.trip_id: r.charge_trip_id for r in pairs.collect()} == {2: 1, 4: 3, 5: None, 6: 7, 8: None, 12: None}
    assert {r.trip_id for r in refunds.without_pairs(fact, pairs).collect()} == {5, 8, 9, 10, 11, 12}
    assert refunds.pair_refunds(fact.limit(0)).isEmpty()


def test_durations_are_learned_and_kept(spark):
    def minutes(a: int, b: int, hour: int) -> int:
        return (10 + a + 2 * b) * (2 if hour == 17 else 1)

    rows = [(a, b, day, hour, minutes(a, b, hour)) for a in range(8) for b in range(8) for day in (1, 2) for hour in (3, 17)] * 5
    rows += [(1, 1, 1, 3, 100_000), (1, 1, 1, 3, -60)]  # broken meters
    layout = "pulocationid int, dolocationid int, pickup_weekday_num int, pickup_hour int, minutes long"
    trips = spark.createDataFrame(rows, layout)
    tables = LastingTables(spark, scratch_path(spark, "durations"))
    durations.fit(trips, tables)
    model = durations.Model.stored(tables)
    for r in durations.estimated(trips.where("minutes BETWEEN 0 AND 300").distinct(), model).collect():
        assert r.est_minutes == pytest.approx(r.minutes, rel=0.1, abs=1)
    unknown = durations.estimated(spark.createDataFrame([(99, 98, 5, 12, None)], layout), model).first()
    assert unknown.est_minutes == pytest.approx(model.mean)
    nothing = durations.fit(trips.limit(0), LastingTables(spark, scratch_path(spark, "durations")))
    assert {r.est_minutes for r in durations.estimated(trips, nothing).collect()} == {0.0}
