"""Whole-pipeline jobs: full rebuild of the star schema and marts, and the checks."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.jobs.models import landed, trips, write_fact
from farebox.plans import marts, quality, star
from farebox.schemas import FACT_COLUMNS, RAW_WITH_SOURCE_SCHEMA
from farebox.session import Warehouse


def build_marts(places: DataFrame, fares: DataFrame, dims: dict[str, DataFrame], routes: DataFrame | None = None,
                dropoffs: DataFrame | None = None) -> dict[str, Callable[[], DataFrame]]:
    """Functions that plan the nine marts over partial aggregates of the fact and its dimensions.

    Without ``routes`` and ``dropoffs``, ``places`` is the fact itself."""
    dates, zones = dims["build_dim_date"], dims["build_dim_zone"]
    between = places if routes is None else routes
    return {
        "mart_daily_summary": lambda: marts.daily_summary(places, dates, dropoffs),
        "mart_monthly_trends": lambda: marts.monthly_trends(places, dropoffs),
        "mart_peak_hours": lambda: marts.peak_hours(places, dates),
        "mart_revenue_by_payment": lambda: marts.revenue_by_payment(fares, dims["build_dim_payment"]),
        "mart_top_zones": lambda: marts.top_zones(places, zones, routes=routes),
        "mart_top_routes": lambda: marts.top_routes(between, zones),
        "mart_airport_summary": lambda: marts.airport_summary(between, zones),
        "mart_fare_bins": lambda: marts.fare_bins(fares),
        "mart_zone_hour_heatmap": lambda: marts.zone_hour_heatmap(places, zones, dates),
    }


#: The stored partial aggregates by name, and what each is summed by.
SUM_KEYS = {"place_sums": marts.PLACE_KEYS, "route_sums": marts.ROUTE_KEYS, "dropoff_sums": marts.DROPOFF_KEYS,
            "fare_sums": marts.FARE_KEYS}


def fact_sums(fact: DataFrame) -> dict[str, DataFrame]:
    """The partial aggregates of a fact, or of one of its loads, that all marts are built from."""
    return {name: marts.partial_sums(fact, *keys) for name, keys in SUM_KEYS.items()}


@cache
def fact_layouts() -> tuple[T.StructType, dict[str, T.StructType]]:
    """The layouts of the fact and of its partial aggregates, to read tables that may hold no file."""
    trips = star.trip_columns(star.stage_trips(
        SparkSession.active().createDataFrame([], RAW_WITH_SOURCE_SCHEMA))).withColumn("trip_id", F.lit(0).cast("bigint"))
    return trips.select(*FACT_COLUMNS).schema, {name: df.schema for name, df in fact_sums(trips).items()}


def write_all(wh: Warehouse, tables: dict[str, DataFrame | Callable[[], DataFrame]],
              single_file: bool = False) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs and return them read back.

    Each table is a separate job; submitting them together lets the
    scheduler fill the cluster with the tasks of several small jobs at once.
    Tables given as functions are planned at the same time, too.
    """
    def write(item):
        name, table = item
        df = table() if callable(table) else table
        return name, wh.write(df.coalesce(1) if single_file else df, name)

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return dict(pool.map(write, tables.items()))


def dimensions(spark: SparkSession, staged: DataFrame, zones: DataFrame,
               dates: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five dimensions (lazy); ``dates`` replaces the date dimension when
    it is maintained incrementally."""
    return {
        "build_dim_date": dates if dates is not None else star.dim_date(staged),
        "build_dim_zone": star.dim_zone(zones),
        "build_dim_payment": star.dim_payment(spark),
        "build_dim_ratecode": star.dim_ratecode(spark),
        "build_dim_vendor": star.dim_vendor(spark),
    }


def write_dimensions(spark: SparkSession, staged: DataFrame, zones: DataFrame,
                     wh: Warehouse, dates: DataFrame | None = None) -> dict[str, DataFrame]:
    """Rebuild and overwrite the five dimensions."""
    return write_all(wh, dimensions(spark, staged, zones, dates))


def write_marts(sums: dict[str, DataFrame], dims: dict[str, DataFrame], wh: Warehouse) -> dict[str, DataFrame]:
    """Overwrite the nine marts from the fact's sums; each is small, so it is written as one file in its order."""
    planned = build_marts(sums["place_sums"], sums["fare_sums"], dims, sums["route_sums"], sums["dropoff_sums"])
    return write_all(wh, planned, single_file=True)


def build_tables(staged: DataFrame, zones: DataFrame, wh: Warehouse, sums: Warehouse) -> dict[str, DataFrame]:
    """Dimensions, the full fact and the marts, in dependency order; the fact's partial aggregates go to ``sums``.

    The dimensions and the fact depend only on staging, so they are built
    concurrently; the fact is then summed once, and the marts are built from the sums.
    """
    with ThreadPoolExecutor(max_workers=1) as pool:
        fact_job = pool.submit(write_fact, wh, staged, "build_fact_full")
        dims = write_dimensions(wh.spark, staged, zones, wh)
        fact = fact_job.result()
    stored = write_all(sums, fact_sums(fact))
    return dims | {"build_fact_full": fact} | write_marts(stored, dims, wh)


def rebuild_all(spark: SparkSession, tables_dir: str, wh: Warehouse) -> dict[str, DataFrame]:
    """The staging view over the landed trips and all tables built from it."""
    zones = spark.read.parquet(f"{tables_dir}/taxi_zones.parquet")
    return build_tables(star.publish_staging(landed(spark, tables_dir)), zones, wh, wh)


def row_counts(spark: SparkSession, built: dict[str, DataFrame]) -> DataFrame:
    """Row count of every written table, counted concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, len(built))) as pool:
        counts = list(pool.map(lambda item: (item[0], item[1].count()), built.items()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the whole star schema and marts; one row count per table written."""
    wh = Warehouse.fresh(spark, "rebuild")
    return row_counts(spark, rebuild_all(spark, tables_dir, wh))


# ---------------------------------------------------------------- checks


def _fact_only(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    wh = Warehouse.fresh(spark, "checks")
    return {quality.FACT: write_fact(wh, star.stage_trips(landed(spark, tables_dir)), "fact")}


def _trips_only(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The fact without ids, for rules on other columns."""
    return {quality.FACT: trips(spark, tables_dir)}


def _fact_and_dims(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    wh = Warehouse.fresh(spark, "checks")
    staged = star.stage_trips(landed(spark, tables_dir))
    tables = write_dimensions(spark, staged, spark.read.parquet(f"{tables_dir}/taxi_zones.parquet"), wh)
    tables[quality.FACT] = write_fact(wh, staged, "fact")
    return tables


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts in the fact's ten required columns."""
    rules = [r for r in quality.FACT_RULES if r.check == "not_null"]
    return quality.per_column(quality.evaluate(_fact_only(spark, tables_dir), rules))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact values outside their accepted lists (weekday number, store-and-forward flag)."""
    return quality.per_column(quality.evaluate(_trips_only(spark, tables_dir), quality.FACT_ACCEPTED))


def check_expressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows breaking the declared range rules."""
    return quality.per_column(quality.evaluate(_trips_only(spark, tables_dir), quality.FACT_EXPRESSIONS))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact foreign keys with no row in their dimension."""
    return quality.per_column(quality.evaluate(_fact_and_dims(spark, tables_dir), quality.FACT_RELATIONSHIPS))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated key values in the dimensions, the fact and the daily mart."""
    tables = _fact_and_dims(spark, tables_dir)
    tables["mart_daily_summary"] = marts.daily_summary(tables[quality.FACT], tables["build_dim_date"])
    return quality.per_column(quality.evaluate(tables, quality.UNIQUE_RULES), with_table=True)


def check_dimension_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and accepted-value checks on the five dimensions."""
    wh = Warehouse.fresh(spark, "checks")
    staged = star.stage_trips(landed(spark, tables_dir))
    dims = write_dimensions(spark, staged, spark.read.parquet(f"{tables_dir}/taxi_zones.parquet"), wh)
    return quality.evaluate(dims, quality.DIMENSION_ROW_RULES)


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return rebuild_all(spark, tables_dir, Warehouse.fresh(spark, "checks"))


def check_mart_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null and accepted-value checks on the nine marts."""
    return quality.evaluate(_all_tables(spark, tables_dir), quality.MART_COLUMN_RULES)


def check_mart_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range rules on the marts (the heatmap's cell minimum can fail by design)."""
    report = quality.evaluate(_all_tables(spark, tables_dir), quality.MART_RANGE_RULES)
    return report.select("table_name", "column_name", "failures", "passed")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 110 declared checks, one failure count per check."""
    return quality.evaluate(_all_tables(spark, tables_dir), quality.ALL_RULES)


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined fact rows with the sorted names of every check they fail.

    Clean rows and quarantined rows, the latter with their reasons, are written
    whole to their own tables; the quarantined ids and reasons are returned.
    """
    tables = _fact_and_dims(spark, tables_dir)
    clean, quarantined = quality.split_quarantine(tables[quality.FACT], tables)
    wh = Warehouse.fresh(spark, "quarantine")
    wh.write(clean.select(*FACT_COLUMNS), "fact_clean")
    stored = wh.write(quarantined.select(*FACT_COLUMNS, "reasons"), "fact_quarantine")
    return stored.select("trip_id", "reasons")
