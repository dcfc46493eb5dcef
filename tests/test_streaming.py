"""State tests for file ingestion and streaming totals, each in a fresh folder.

Every trip row and object here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.schemas import RAW_SCHEMA
from farebox.streaming import totals


def trip(pickup, total="10.00", vendor=1):
    vals = {f.name: None for f in RAW_SCHEMA.fields}
    vals.update(vendorid=vendor, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup,
                total_amount=Decimal(total), pulocationid=7)
    return tuple(vals[f.name] for f in RAW_SCHEMA.fields)


def write_object(spark, folder, name, rows, drifted=False):
    """One Parquet file named ``name`` in ``folder``; ``drifted`` uses the later column layout."""
    df = spark.createDataFrame(rows, RAW_SCHEMA)
    if drifted:
        df = df.select(F.col("vendorid").cast("bigint").alias("VendorID"),
                       *[F.col(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")],
                       F.col("total_amount").cast("double").alias("total_amount"),
                       F.col("pulocationid").cast("bigint").alias("PULocationID"),
                       F.lit(2.5).alias("cbd_congestion_fee"))
    tmp = tempfile.mkdtemp(prefix="obj-", dir=folder + "-staging")
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/out")
    part = [f for f in os.listdir(tmp + "/out") if f.endswith(".parquet")][0]
    os.replace(os.path.join(tmp, "out", part), os.path.join(folder, name))


@pytest.fixture()
def bucket():
    root = tempfile.mkdtemp(prefix="farebox-stream-")
    folders = {k: os.path.join(root, k) for k in ("landing", "raw", "state", "log", "ckpt")}
    os.makedirs(folders["landing"])
    os.makedirs(folders["landing"] + "-staging")
    return folders


def test_daily_totals_survive_restart_without_double_counting(spark, bucket):
    land = bucket["landing"]
    write_object(spark, land, "yellow_a.parquet", [trip("2024-01-01 10:00:00", "1.10"), trip("bad")])
    write_object(spark, land, "yellow_b.parquet", [trip("2024-01-02 10:00:00", "2.20")])
    first = totals.run_daily_totals(spark, land, bucket["log"], bucket["ckpt"], max_files_per_trigger=1)
    assert {(r.trip_date.isoformat(), r.trips, r.revenue) for r in first.collect()} == {
        ("2024-01-01", 1, Decimal("1.10")), ("2024-01-02", 1, Decimal("2.20"))}
    # A late row for an earlier day arrives after a restart.
    write_object(spark, land, "yellow_c.parquet", [trip("2024-01-01 23:00:00", "3.30")])
    second = totals.run_daily_totals(spark, land, bucket["log"], bucket["ckpt"], max_files_per_trigger=1)
    assert {(r.trip_date.isoformat(), r.trips, r.revenue) for r in second.collect()} == {
        ("2024-01-01", 2, Decimal("4.40")), ("2024-01-02", 1, Decimal("2.20"))}


def test_hourly_counts_keep_null_zones_and_late_rows(spark, bucket):
    land = bucket["landing"]
    rows = [trip("2024-01-01 10:05:00"), trip("2024-01-01 10:55:00"), trip("2024-01-01 11:00:00")]
    nulls = list(trip("2024-01-01 10:30:00"))
    nulls[[f.name for f in RAW_SCHEMA.fields].index("pulocationid")] = None
    write_object(spark, land, "yellow_a.parquet", rows + [tuple(nulls)])
    write_object(spark, land, "yellow_b.parquet", [trip("2023-06-01 00:00:00")])
    out = totals.run_hourly_zone_counts(spark, land, bucket["log"], bucket["ckpt"], max_files_per_trigger=1)
    got = {(r.window_start.isoformat(sep=" "), r.pulocationid, r.trips) for r in out.collect()}
    assert got == {("2024-01-01 10:00:00", 7, 2), ("2024-01-01 11:00:00", 7, 1),
                   ("2024-01-01 10:00:00", None, 1), ("2023-06-01 00:00:00", 7, 1)}


def test_totals_keep_their_state_in_few_partitions(spark, bucket):
    write_object(spark, bucket["landing"], "yellow_a.parquet", [trip("2024-01-01 10:00:00")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert totals.run_daily_totals(spark, bucket["landing"], bucket["log"], bucket["ckpt"]).count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(os.path.join(bucket["ckpt"], "state", "0")) if name.isdigit()]
    assert len(partitions) == totals.STATE_PARTITIONS
