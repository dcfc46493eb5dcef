"""Jobs over landed files, bucket listings and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.models import landed
from farebox.operators.schema import sync_columns
from farebox.plans import files, zones
from farebox.schemas import RAW_WITH_SOURCE_SCHEMA
from farebox.session import Warehouse, path_exists, read_table, table_path
from farebox.sources.landed import bind_raw_columns, yellow_rows


def file_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.file_first_seen(read_table(spark, tables_dir, "bucket_listings"))


def overwritten_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.overwritten_objects(read_table(spark, tables_dir, "bucket_listings"))


def duplicate_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.duplicate_trip_report(landed(spark, tables_dir))


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct landed yellow trips, written as a table."""
    return Warehouse.fresh(spark, "dedupe").write(files.dedupe_trips(landed(spark, tables_dir)), "distinct_trips")


def reloaded_file_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return files.reloaded_file_overlap(landed(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    v1 = read_table(spark, tables_dir, "landed_trips").schema
    v2 = read_table(spark, tables_dir, "landed_trips_v2").schema
    return files.schema_drift_report(spark, v1, v2)


def upsert_zone_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone lookup with corrections merged, written to a new location."""
    known = path_exists(spark, table_path(tables_dir, "taxi_zones"))
    merged = zones.upsert_zone_updates(read_table(spark, tables_dir, "taxi_zones") if known else None,
                                       read_table(spark, tables_dir, "zone_updates"))
    return Warehouse.fresh(spark, "zones").write(merged, "taxi_zones_merged")


def zone_update_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    before = read_table(spark, tables_dir, "taxi_zones")
    after = zones.upsert_zone_updates(before, read_table(spark, tables_dir, "zone_updates"))
    return zones.zone_update_diff(before, after)


def sync_raw_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw yellow rows evolved to the drifted batch's schema plus the batch, written anew."""
    target = yellow_rows(landed(spark, tables_dir))
    batch = read_table(spark, tables_dir, "landed_trips_v2")
    return Warehouse.fresh(spark, "raw_synced").write(sync_columns(target, batch), "raw")


def copy_files_into_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every landed yellow file of both layouts to a raw table, bound by name.

    Each input table holds files of one layout, so each is bound to the raw
    columns on its own before the union.
    """
    wh = Warehouse.fresh(spark, "raw")
    empty = spark.createDataFrame([], RAW_WITH_SOURCE_SCHEMA)
    wh.write(empty, "raw")
    for name in ("landed_trips", "landed_trips_v2"):
        files_df = yellow_rows(read_table(spark, tables_dir, name))
        wh.write(bind_raw_columns(files_df), "raw", mode="append")
    return wh.read("raw")
