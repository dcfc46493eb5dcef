"""Landed-file analysis, zone maintenance and raw loading against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.jobs import files as jobs
from farebox.plans import files, zones
from farebox.schemas import RAW_COLUMNS, RAW_WITH_SOURCE_SCHEMA
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.file_first_seen, files.FILE_FIRST_SEEN_SQL),
    (jobs.overwritten_objects, files.OVERWRITTEN_OBJECTS_SQL),
    (jobs.duplicate_trip_report, files.DUPLICATE_TRIP_REPORT_SQL),
    (jobs.dedupe_trips, files.DEDUPE_TRIPS_SQL),
    (jobs.reloaded_file_overlap, files.RELOADED_FILE_OVERLAP_SQL),
    (jobs.upsert_zone_updates, zones.UPSERT_ZONE_UPDATES_SQL),
    (jobs.zone_update_diff, zones.ZONE_UPDATE_DIFF_SQL),
    (jobs.copy_files_into_raw, files.COPY_FILES_INTO_RAW_SQL),
    (jobs.sync_raw_columns, files.SYNC_RAW_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_overwritten_object_found_at_larger_scale(spark):
    import os
    big = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same_rows(jobs.overwritten_objects(spark, big), duck(big), files.OVERWRITTEN_OBJECTS_SQL)


def test_schema_drift_statuses(spark, small_dir):
    got = {r.column_name: (r.name_v1, r.name_v2, r.type_v1, r.type_v2, r.status)
           for r in jobs.schema_drift_report(spark, small_dir).collect()}
    assert got["cbd_congestion_fee"] == (None, "cbd_congestion_fee", None, "double", "added")
    assert got["vendorid"] == ("vendorid", "VendorID", "int", "bigint", "retyped")
    assert got["airport_fee"][4] == "retyped"
    assert got["tpep_pickup_datetime"][4] == "same"
    assert got["source_file"][4] == "same"


def test_schema_drift_renamed_and_dropped(spark):
    from pyspark.sql import types as T
    v1 = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("gone", T.StringType())])
    v2 = T.StructType([T.StructField("a", T.IntegerType())])
    got = {r.column_name: r.status for r in files.schema_drift_report(spark, v1, v2).collect()}
    assert got == {"a": "renamed", "gone": "dropped"}


def test_upsert_is_idempotent(spark, small_dir):
    from farebox.session import read_table
    base = read_table(spark, small_dir, "taxi_zones")
    updates = read_table(spark, small_dir, "zone_updates")
    once = zones.upsert_zone_updates(base, updates)
    twice = zones.upsert_zone_updates(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_overlap_pairs_against_brute_force(spark):
    # Made-up rows: trip t1 sits in three files, t2 in two, t3 in one.
    def row(trip, f):
        vals = {c: None for c in RAW_COLUMNS}
        vals["vendorid"] = trip
        vals["source_file"] = f
        return vals
    data = [row(1, "yellow_a"), row(1, "yellow_b"), row(1, "yellow_c"), row(1, "yellow_c"),
            row(2, "yellow_a"), row(2, "yellow_b"), row(3, "yellow_c"), row(4, "green_x"), row(1, "green_x")]
    from farebox.schemas import RAW_WITH_SOURCE_SCHEMA
    df = spark.createDataFrame([tuple(r[c] for c in RAW_WITH_SOURCE_SCHEMA.names) for r in data],
                               RAW_WITH_SOURCE_SCHEMA)
    got = {(r.file_a, r.file_b): (r.shared_trips, r.trips_a, r.trips_b)
           for r in files.reloaded_file_overlap(df).collect()}
    assert got == {("yellow_a", "yellow_b"): (2, 2, 2), ("yellow_a", "yellow_c"): (1, 2, 2),
                   ("yellow_b", "yellow_c"): (1, 2, 2)}
    dup = files.duplicate_trip_report(df).where(F.col("vendorid") == 1).first()
    assert (dup.copies, dup.files) == (4, 3)


def test_overlaps_of_many_files_are_found_without_sorting_trips(spark):
    # Made-up files: each of 130 holds its own trip and one that it shares with the file 65 before it.
    rows = [{"vendorid": v, "source_file": f"yellow_{n:03}.parquet"} for n in range(130) for v in (n, 1000 + n % 65)]
    found = files.reloaded_file_overlap(spark.createDataFrame(rows, RAW_WITH_SOURCE_SCHEMA))
    assert [tuple(r) for r in found.collect()] == [
        (f"yellow_{n:03}.parquet", f"yellow_{n + 65:03}.parquet", 1, 2, 2) for n in range(65)]
    assert "ObjectHashAggregate(keys=[vendorid" not in found._jdf.queryExecution().toString()
