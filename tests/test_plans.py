"""Physical plan checks: built-in expressions only, pushdown and pruning at the
scan, small dimensions broadcast, and no single-partition window over trips."""

from __future__ import annotations

import contextlib
import io

from farebox.jobs.models import landed, trips, zone_dim
from farebox.plans import files, incremental, marts, star


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def all_marts(spark, tables_dir):
    fact = trips(spark, tables_dir)
    dates = star.dim_date(star.stage_trips(landed(spark, tables_dir)))
    zd = zone_dim(spark, tables_dir)
    return {
        "daily": marts.daily_summary(fact, dates),
        "monthly": marts.monthly_trends(fact),
        "peak": marts.peak_hours(fact, dates),
        "payment": marts.revenue_by_payment(fact, star.dim_payment(spark)),
        "zones": marts.top_zones(fact, zd),
        "routes": marts.top_routes(fact, zd),
        "airport": marts.airport_summary(fact, zd),
        "bins": marts.fare_bins(fact),
        "heatmap": marts.zone_hour_heatmap(fact, zd, dates),
    }


def test_marts_use_no_python_udf(spark, small_dir):
    for name, df in all_marts(spark, small_dir).items():
        plan = plan_of(df)
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
            assert marker not in plan, name


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = plan_of(marts.fare_bins(trips(spark, small_dir)))
    assert "StringStartsWith(source_file,yellow_)" in plan
    assert "IsNotNull(tpep_pickup_datetime)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    for unused in ("vendorid", "ratecodeid", "payment_type", "airport_fee", "store_and_fwd_flag"):
        assert unused not in read_schema


def test_zone_dimension_is_broadcast(spark, small_dir):
    plan = plan_of(marts.top_zones(trips(spark, small_dir), zone_dim(spark, small_dir)))
    assert "BroadcastHashJoin" in plan


def test_trip_numbering_is_range_partitioned(spark, small_dir):
    fact = star.fact_full(star.stage_trips(landed(spark, small_dir)))
    plan = plan_of(fact)
    # Ids come from a broadcast of per-partition offsets joined to stored, tagged rows.
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan
    ids = [r.trip_id for r in fact.select("trip_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_ids_follow_the_global_order(spark, small_dir):
    """Same (id, row) pairs as a single global row_number; exact copies are interchangeable."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from farebox.schemas import TRIP_ORDER
    fact = star.fact_full(star.stage_trips(landed(spark, small_dir))).select("trip_id", *TRIP_ORDER)
    order = [F.col(c).asc_nulls_last() for c in TRIP_ORDER]
    expected = fact.drop("trip_id").select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("trip_id"),
                                           *TRIP_ORDER)
    assert fact.exceptAll(expected).count() == 0
    assert expected.exceptAll(fact).count() == 0


def test_repeated_trips_are_shuffled_once(spark, small_dir):
    plan = plan_of(files.duplicate_trip_report(landed(spark, small_dir)))
    assert plan.count("hashpartitioning(") == 1


def test_trips_are_not_sorted_to_find_their_first_file(spark, small_dir):
    plan = plan_of(files.dedupe_trips(landed(spark, small_dir)))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_trips_stay_in_place_to_find_their_load(spark, small_dir):
    loads = spark.createDataFrame([("yellow_tripdata_2024-01-p000-1.parquet", 1)], "source_file string, load_rank int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = plan_of(incremental.late_rows_skipped(landed(spark, small_dir), loads))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 2
