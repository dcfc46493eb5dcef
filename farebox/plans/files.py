"""Landed files: landing order, rewrites, repeated trips and schema drift.

A trip's identity is the tuple of its 19 raw columns (NULL equal to NULL,
text compared exactly); the object it came from is not part of it. Grouping
by the full tuple, rather than by a hash of it, keeps every answer exact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import RAW_COLUMNS
from farebox.sources.landed import PARQUET_SUFFIX, YELLOW_PREFIX, yellow_rows

# ------------------------------------------------------------ listings


def yellow_parquet_objects(listings: DataFrame, prefix: str = YELLOW_PREFIX) -> DataFrame:
    """Listing rows of yellow-trip Parquet objects (case-sensitive prefix, '.parquet' suffix)."""
    name = F.col("object_name")
    return listings.where(name.startswith(prefix) & name.endswith(PARQUET_SUFFIX))


def file_first_seen(listings: DataFrame, prefix: str = YELLOW_PREFIX) -> DataFrame:
    """Landing order: the first poll run that listed each yellow Parquet object."""
    first = (yellow_parquet_objects(listings, prefix).groupBy("object_name")
             .agg(F.min(F.struct("run_id", "run_at", "object_size")).alias("f")))
    # One row per object name: a small table, ranked in one window.
    rank = F.row_number().over(Window.orderBy(F.col("f.run_id"), F.col("object_name")))
    return first.select("object_name", F.col("f.run_id").alias("first_run_id"),
                        F.col("f.run_at").alias("first_run_at"), rank.alias("landing_rank"),
                        F.col("f.object_size").alias("first_size")).orderBy("landing_rank")


def overwritten_objects(listings: DataFrame) -> DataFrame:
    """Objects rewritten in place: one name listed with more than one write time.

    Name-based ingestion never reloads these, so their new content is missed.
    """
    g = listings.groupBy("object_name").agg(
        F.count_distinct("updated_at").alias("versions"),
        F.min("updated_at").alias("first_updated_at"),
        F.max("updated_at").alias("last_updated_at"),
        F.min("run_id").alias("first_run_id"),
        F.max(F.struct("run_id", "object_size")).alias("last"))
    return g.where(F.col("versions") > 1).select(
        "object_name", F.col("versions").cast("bigint"), "first_updated_at", "last_updated_at",
        "first_run_id", F.col("last.object_size").alias("last_size")).orderBy("object_name")


# --------------------------------------------------------- repeated trips


def duplicate_trip_report(landed: DataFrame) -> DataFrame:
    """Sets of identical yellow trip rows with two or more copies, and in how many files.

    The names of a trip's files are collected, because a distinct count would shuffle
    all trips a second time."""
    g = yellow_rows(landed).groupBy(*RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.size(F.collect_set("source_file")).alias("files"))
    return g.where(F.col("copies") >= 2).select(*RAW_COLUMNS, F.col("copies").cast("bigint"),
                                                F.col("files").cast("bigint"))


def _numbered_files(rows: DataFrame) -> DataFrame:
    """(source_file, file_no) of the files that ``rows`` came from, from 1 in name order."""
    # One row per file: a small table, ranked in one window.
    return rows.select("source_file").distinct().select(
        "source_file", F.row_number().over(Window.orderBy("source_file")).alias("file_no"))


def dedupe_trips(landed: DataFrame) -> DataFrame:
    """Distinct yellow trips, with the smallest file name holding each and its copy count.

    The aggregate combines map-side, so a trip repeated a huge number of
    times is reduced before the shuffle. Files are compared by their place in
    name order: Spark would sort all trips to find the smallest text.
    """
    rows = yellow_rows(landed)
    files = _numbered_files(rows)
    trips = rows.join(F.broadcast(files), "source_file").groupBy(*RAW_COLUMNS).agg(
        F.min("file_no").alias("file_no"), F.count(F.lit(1)).alias("copies"))
    return trips.join(F.broadcast(files), "file_no").select(*RAW_COLUMNS, F.col("source_file").alias("first_file"), "copies")


def reloaded_file_overlap(landed: DataFrame) -> DataFrame:
    """Pairs of yellow files sharing trips, with shared and per-file distinct trip counts.

    One grouped aggregate reduces every distinct trip to the set of files
    holding it, one bit for each file in as many whole numbers as that takes:
    Spark would sort all trips to collect their files' names. Trips are then
    counted per distinct set, and only those sets (few, and bounded by the
    files) are turned into names and file pairs. No per-trip pairs are ever
    produced.
    """
    rows = yellow_rows(landed)
    files = _numbered_files(rows).select("source_file", F.expr("file_no DIV 64").alias("word"),
                                         F.expr("shiftleft(1L, file_no % 64)").alias("bit"))
    words = [f"files_{i}" for i in range(files.count() // 64 + 1)]
    trips = rows.join(F.broadcast(files), "source_file").groupBy(*RAW_COLUMNS).agg(
        *[F.bit_or(F.when(F.col("word") == i, F.col("bit")).otherwise(F.lit(0))).alias(w) for i, w in enumerate(words)])
    sets = trips.groupBy(*words).agg(F.count(F.lit(1)).alias("trips"))
    holds = reduce(Column.__or__, [(F.col("word") == i) & (F.col(w).bitwiseAND(F.col("bit")) != 0) for i, w in enumerate(words)])
    file_sets = (sets.join(F.broadcast(files), holds).groupBy(*words, "trips")
                 .agg(F.array_sort(F.collect_list("source_file")).alias("files")))
    per_file = (file_sets.select(F.explode("files").alias("source_file"), "trips")
                .groupBy("source_file").agg(F.sum("trips").alias("trips")))
    pairs = F.flatten(F.transform(
        "files", lambda a, i: F.transform(F.slice("files", i + 2, F.size("files")),
                                          lambda b: F.struct(a.alias("file_a"), b.alias("file_b")))))
    shared = (file_sets.select(F.explode(pairs).alias("p"), "trips")
              .groupBy(F.col("p.file_a").alias("file_a"), F.col("p.file_b").alias("file_b"))
              .agg(F.sum("trips").alias("shared_trips")))
    a = per_file.select(F.col("source_file").alias("file_a"), F.col("trips").alias("trips_a"))
    b = per_file.select(F.col("source_file").alias("file_b"), F.col("trips").alias("trips_b"))
    return (shared.join(a, "file_a").join(b, "file_b")
            .select("file_a", "file_b", F.col("shared_trips").cast("bigint"),
                    F.col("trips_a").cast("bigint"), F.col("trips_b").cast("bigint"))
            .orderBy("file_a", "file_b"))


# ------------------------------------------------------------ schema drift


def schema_drift_report(spark: SparkSession, v1: T.StructType, v2: T.StructType) -> DataFrame:
    """Column-by-column comparison of two schemas, matching names ignoring case.

    Works on table metadata only: no row is read.
    """
    first = {f.name.lower(): f for f in v1.fields}
    second = {f.name.lower(): f for f in v2.fields}
    rows = []
    for key in sorted(set(first) | set(second)):
        a, b = first.get(key), second.get(key)
        if a is None:
            status = "added"
        elif b is None:
            status = "dropped"
        elif a.dataType != b.dataType:
            status = "retyped"
        elif a.name != b.name:
            status = "renamed"
        else:
            status = "same"
        rows.append((key, a.name if a else None, b.name if b else None,
                     a.dataType.simpleString() if a else None, b.dataType.simpleString() if b else None, status))
    return spark.createDataFrame(
        rows, "column_name string, name_v1 string, name_v2 string, type_v1 string, type_v2 string, status string")


# --------------------------------------------------------- reference SQL

_RAW = ", ".join(RAW_COLUMNS)

FILE_FIRST_SEEN_SQL = """
SELECT object_name, first_run_id, first_run_at,
       CAST(row_number() OVER (ORDER BY first_run_id, object_name) AS INTEGER) AS landing_rank, first_size
FROM (SELECT object_name, min(run_id) AS first_run_id, arg_min(run_at, run_id) AS first_run_at,
             arg_min(object_size, run_id) AS first_size
      FROM bucket_listings WHERE starts_with(object_name, 'yellow_') AND ends_with(object_name, '.parquet')
      GROUP BY 1)
ORDER BY landing_rank"""

OVERWRITTEN_OBJECTS_SQL = """
SELECT object_name, count(DISTINCT updated_at) AS versions, min(updated_at) AS first_updated_at,
       max(updated_at) AS last_updated_at, min(run_id) AS first_run_id, arg_max(object_size, run_id) AS last_size
FROM bucket_listings GROUP BY 1 HAVING count(DISTINCT updated_at) > 1 ORDER BY 1"""

DUPLICATE_TRIP_REPORT_SQL = f"""
SELECT {_RAW}, count(*) AS copies, count(DISTINCT source_file) AS files
FROM landed_trips WHERE starts_with(source_file, 'yellow_')
GROUP BY ALL HAVING count(*) >= 2"""

DEDUPE_TRIPS_SQL = f"""
SELECT {_RAW}, min(source_file) AS first_file, count(*) AS copies
FROM landed_trips WHERE starts_with(source_file, 'yellow_') GROUP BY ALL"""

_TRIP_KEY = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in RAW_COLUMNS)

RELOADED_FILE_OVERLAP_SQL = f"""
WITH t AS (SELECT DISTINCT {_RAW}, source_file FROM landed_trips WHERE starts_with(source_file, 'yellow_')),
per_file AS (SELECT source_file, count(*) AS trips FROM t GROUP BY 1),
shared AS (
  SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_trips
  FROM t a JOIN t b ON {_TRIP_KEY} AND a.source_file < b.source_file
  GROUP BY 1, 2
)
SELECT s.file_a, s.file_b, s.shared_trips, pa.trips AS trips_a, pb.trips AS trips_b
FROM shared s JOIN per_file pa ON s.file_a = pa.source_file JOIN per_file pb ON s.file_b = pb.source_file
ORDER BY 1, 2"""

_MONEY_COLS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]


def _bound_v2(col: str) -> str:
    """A drifted-file column bound to its raw type (whole doubles to int, money to cents)."""
    src = {"vendorid": "VendorID", "ratecodeid": "RatecodeID", "pulocationid": "PULocationID",
           "dolocationid": "DOLocationID", "airport_fee": "Airport_fee"}.get(col, col)
    if col in _MONEY_COLS:
        return f"TRY_CAST(round({src}, 2) AS DECIMAL(12,2)) AS {col}"
    if col in ("vendorid", "pulocationid", "dolocationid", "payment_type"):
        return f"TRY_CAST({src} AS INTEGER) AS {col}"
    if col in ("passenger_count", "ratecodeid"):
        return f"CASE WHEN {src} = floor({src}) THEN TRY_CAST({src} AS INTEGER) END AS {col}"
    return f"{src} AS {col}"


COPY_FILES_INTO_RAW_SQL = f"""
SELECT {_RAW}, source_file FROM landed_trips WHERE starts_with(source_file, 'yellow_')
UNION ALL
SELECT {', '.join(_bound_v2(c) for c in RAW_COLUMNS)}, source_file
FROM landed_trips_v2 WHERE starts_with(source_file, 'yellow_')"""

_V2_TYPES = {"vendorid": "BIGINT", "passenger_count": "DOUBLE", "ratecodeid": "DOUBLE", "pulocationid": "BIGINT",
             "dolocationid": "BIGINT", "payment_type": "BIGINT"}


def _v1_as_v2(col: str) -> str:
    if col in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag"):
        return col
    return f"CAST({col} AS {_V2_TYPES.get(col, 'DOUBLE')}) AS {col}"


SYNC_RAW_COLUMNS_SQL = f"""
SELECT {', '.join(_v1_as_v2(c) for c in RAW_COLUMNS)}, CAST(NULL AS DOUBLE) AS cbd_congestion_fee, source_file
FROM landed_trips WHERE starts_with(source_file, 'yellow_')
UNION ALL
SELECT VendorID AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID AS ratecodeid, store_and_fwd_flag, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, source_file
FROM landed_trips_v2"""
