"""Star schema: staging, the five dimensions and the trip fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.timeparts import (
    minutes_between, parse_trip_time, short_day_name, short_month_name, weekday_number,
)
from farebox.operators.ids import number_rows
from farebox.plans.codes import PAYMENT_CODES, RATE_CODES, VENDORS
from farebox.schemas import FACT_COLUMNS, RAW_COLUMNS, TRIP_ORDER
from farebox.sources.landed import yellow_rows

# ---------------------------------------------------------------- staging


def stage_trips(raw: DataFrame) -> DataFrame:
    """The 19 raw columns of yellow-trip rows, unchanged: nothing is cast,
    trimmed, filtered or deduplicated."""
    return yellow_rows(raw).select(*RAW_COLUMNS)


def publish_staging(raw: DataFrame, view_name: str = "staged_trips") -> DataFrame:
    """Publish staging as a temporary view (not stored) and return it."""
    staged = stage_trips(raw)
    staged.createOrReplaceTempView(view_name)
    return staged.sparkSession.table(view_name)


# ---------------------------------------------------------- dimensions

def dim_payment(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(PAYMENT_CODES, "payment_type int, payment_desc string")


def dim_ratecode(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RATE_CODES, "ratecodeid int, ratecode_desc string")


def dim_vendor(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENDORS, "vendorid int, vendor_short_name string, vendor_full_name string")


def dim_zone(zones: DataFrame) -> DataFrame:
    """Zone dimension: the lookup renamed; values are kept exactly."""
    return zones.select(
        F.col("location_id").cast("int").alias("location_id"),
        F.col("borough"),
        F.col("zone").alias("zone_name"),
        F.col("service_zone"),
    )


def date_attributes(d: Column) -> list[Column]:
    """Calendar columns of the date dimension for a date expression."""
    dow = weekday_number(d)
    return [
        d.alias("date_id"),
        d.alias("date"),
        dow.alias("day_of_week"),
        short_day_name(d).alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.coalesce(dow.isin(0, 6), F.lit(False)).alias("is_weekend"),
        F.month(d).alias("month_num"),
        short_month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
    ]


def dim_date(staged: DataFrame) -> DataFrame:
    """One row per distinct parsed pickup date of staged rows with pickup text.

    Dates are made distinct before any calendar part is computed, so the
    parse and the twelve derivations run once per date, not once per trip.
    Unparsable text gives one row that is NULL except ``is_weekend``.
    """
    dates = (staged.where(F.col("tpep_pickup_datetime").isNotNull())
             .select(F.to_date(parse_trip_time("tpep_pickup_datetime")).alias("d"))
             .distinct())
    return dates.select(*date_attributes(F.col("d")))


# ---------------------------------------------------------------- fact


def with_pickup(staged: DataFrame) -> DataFrame:
    """The staged rows with pickup text, and their parsed ``pickup_ts``."""
    rows = staged.where(F.col("tpep_pickup_datetime").isNotNull())
    return rows if "pickup_ts" in rows.columns else rows.withColumn("pickup_ts", parse_trip_time("tpep_pickup_datetime"))


def trip_columns(staged: DataFrame, loaded_at: Column | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Parsed times, calendar parts and duration for every staged row with
    pickup text, in fact column order (without ``trip_id``), followed by
    any ``keep`` columns carried through unchanged. A ``pickup_ts`` that
    the rows have already isn't parsed again."""
    loaded = loaded_at if loaded_at is not None else F.current_timestamp()
    parsed = with_pickup(staged).withColumn("dropoff_ts", parse_trip_time("tpep_dropoff_datetime"))
    return parsed.select(
        F.to_date("pickup_ts").alias("trip_date"),
        "pickup_ts",
        "dropoff_ts",
        F.hour("pickup_ts").alias("pickup_hour"),
        weekday_number("pickup_ts").alias("pickup_weekday_num"),
        minutes_between("pickup_ts", "dropoff_ts").alias("trip_duration_min"),
        *[c for c in FACT_COLUMNS[7:-1]],
        loaded.cast(T.TimestampType()).alias("loaded_at"),
        *keep,
    )


def number_trips(staged: DataFrame, start: int | Column = 0, loaded_at: Column | None = None,
                 before: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of staged rows, with a gap-free ``trip_id`` in trip order that continues after ``start``.

    ``before`` names columns to order by first, which are kept. Only raw columns are
    shuffled and sorted; what follows from them is added to the numbered rows."""
    rows = with_pickup(staged).select(*RAW_COLUMNS, "pickup_ts", *before)
    hour = F.unix_date(F.to_date("pickup_ts")) * 24 + F.hour("pickup_ts")
    numbered = number_rows(rows, [*before, *TRIP_ORDER], id_col="trip_id", start=start, cells=[*map(F.col, before), hour])
    return trip_columns(numbered, loaded_at, keep=("trip_id", *before)).select(*FACT_COLUMNS, *before)


def fact_full(staged: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The trip fact over all staged rows, ids 1..n in trip order.

    Repeated rows and negative values are kept; unparsable pickup text stays
    with NULL time columns and sorts last.
    """
    return number_trips(staged, loaded_at=loaded_at)


def high_water_mark(fact: DataFrame) -> tuple:
    """Latest pickup and largest trip id of an existing fact, in one pass."""
    row = fact.agg(F.max("pickup_ts").alias("mark"), F.max("trip_id").alias("last_id")).first()
    return row["mark"], row["last_id"]


def fact_increment(staged: DataFrame, mark, last_id, loaded_at: Column | None = None) -> DataFrame:
    """Rows to append to a fact whose latest pickup is ``mark``.

    Only parsable pickups strictly after the mark load; equal-time and late
    rows are skipped. A fact without any pickup (NULL mark) admits every
    parsable row. Ids continue from ``last_id`` (0 when NULL).
    """
    trips = with_pickup(staged).where(F.col("pickup_ts").isNotNull())
    if mark is not None:
        literal = F.lit(mark.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        trips = trips.where(F.col("pickup_ts") > literal)
    return number_trips(trips, start=int(last_id or 0), loaded_at=loaded_at)


def fact_incremental(staged: DataFrame, fact: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The existing fact with the new increment appended."""
    mark, last_id = high_water_mark(fact)
    return fact.select(*FACT_COLUMNS).unionByName(fact_increment(staged, mark, last_id, loaded_at))
