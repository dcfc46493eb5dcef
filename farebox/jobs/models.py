"""Jobs that build the star schema and the nine marts from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.ids import temporary_copies
from farebox.plans import cabs, fares, files, fleet, marts, months, reconcile, star
from farebox.session import LastingTables, Warehouse, read_table, scratch_path
from farebox.sources.landed import bind_raw_columns, yellow_rows


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_trips")


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging over the landed trips, published as a view."""
    return star.publish_staging(landed(spark, tables_dir))


def zone_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_zone(read_table(spark, tables_dir, "taxi_zones"))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact columns without ids: what every mart reads. Numbering is skipped
    because no mart uses ``trip_id``, so Catalyst prunes the scan to the
    columns each mart needs."""
    return star.trip_columns(star.stage_trips(landed(spark, tables_dir)))


def write_fact(wh: Warehouse, staged: DataFrame, table: str) -> DataFrame:
    """Number and store the trips of ``staged``."""
    with temporary_copies(wh.spark):
        return wh.write(star.fact_full(staged), table)


# ------------------------------------------------------------ star schema


def stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 19-column staging relation over the landed yellow rows (a view)."""
    return staged(spark, tables_dir)


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension of observed pickup dates, written in full."""
    wh = Warehouse.fresh(spark, "dim_date")
    return wh.write(star.dim_date(star.stage_trips(landed(spark, tables_dir))), "dim_date")


def build_dim_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone dimension from the zone lookup, written in full."""
    wh = Warehouse.fresh(spark, "dim_zone")
    return wh.write(zone_dim(spark, tables_dir), "dim_location_zone")


def build_fact_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact over every staged row with gap-free ids, written in full."""
    wh = Warehouse.fresh(spark, "fact")
    return write_fact(wh, star.stage_trips(landed(spark, tables_dir)), "fact_yellow_trip")


# ------------------------------------------------------------------ marts


def _write_mart(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return Warehouse.fresh(spark, name).write(df, name)


def mart_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = star.dim_date(star.stage_trips(landed(spark, tables_dir)))
    return _write_mart(spark, marts.daily_summary(trips(spark, tables_dir), dates), "mart_daily_summary")


def mart_monthly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_mart(spark, marts.monthly_trends(trips(spark, tables_dir)), "mart_monthly_trends")


def mart_peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = star.dim_date(star.stage_trips(landed(spark, tables_dir)))
    return _write_mart(spark, marts.peak_hours(trips(spark, tables_dir), dates), "mart_peak_hours")


def mart_revenue_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.revenue_by_payment(trips(spark, tables_dir), star.dim_payment(spark))
    return _write_mart(spark, df, "mart_revenue_by_payment")


def mart_top_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.top_zones(trips(spark, tables_dir), zone_dim(spark, tables_dir))
    return _write_mart(spark, df, "mart_top_zones")


def mart_top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.top_routes(trips(spark, tables_dir), zone_dim(spark, tables_dir))
    return _write_mart(spark, df, "mart_top_routes")


def mart_airport_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.airport_summary(trips(spark, tables_dir), zone_dim(spark, tables_dir))
    return _write_mart(spark, df, "mart_airport_summary")


def mart_fare_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_mart(spark, marts.fare_bins(trips(spark, tables_dir)), "mart_fare_bins")


def mart_zone_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = star.dim_date(star.stage_trips(landed(spark, tables_dir)))
    df = marts.zone_hour_heatmap(trips(spark, tables_dir), zone_dim(spark, tables_dir), dates)
    return _write_mart(spark, df, "mart_zone_hour_heatmap")


# ---------------------------------------------------------------- studies

#: One trip in this many is kept from learning, to measure on.
HELD_OUT = 5


def trips_under_way_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips under way in each hour, at most and on average, for sizing the fleet."""
    return fleet.trips_under_way_hourly(trips(spark, tables_dir))


def expected_fare_audit(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every trip's fare beside the one that its distance, duration and rate code lead to expect.

    The lines it learns stay in ``folder`` as ``fare_lines``, to score later trips with."""
    rows = fares.fare_rows(build_fact_full(spark, tables_dir))
    lines = fares.fit_lines(rows.where(F.col("trip_id") % HELD_OUT != 0),
                            LastingTables(spark, folder or scratch_path(spark, "fares")))
    return fares.expected(rows, lines).select("trip_id", "fare_amount", "expected_fare")


def empty_cab_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when cabs come in or leave empty, each trip counted once however often it was delivered."""
    return cabs.empty_cab_moves(star.trip_columns(files.dedupe_trips(landed(spark, tables_dir))))


def reconcile_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips and revenue that each mart leaves out, by reason."""
    staged, fact, zones = star.stage_trips(landed(spark, tables_dir)), trips(spark, tables_dir), zone_dim(spark, tables_dir)
    wh = Warehouse.fresh(spark, "reconcile-sums")
    # By hour, trips are only counted: with all sums, a task would hold a wide row for nearly each of its trips.
    days = wh.write(marts.partial_sums(fact, "trip_date", "pulocationid"), "day_sums")
    hours = wh.write(marts.partial_sums(fact, *marts.PLACE_KEYS).select(*marts.PLACE_KEYS, "trips"), "hour_counts")
    routes = wh.write(marts.partial_sums(fact, *marts.ROUTE_KEYS), "route_sums")
    return reconcile.reconcile_marts(staged, zones, marts.top_zones(days, zones, routes=routes), marts.top_routes(routes, zones),
                                     marts.zone_hour_heatmap(hours, zones, star.dim_date(staged)))


def month_figures_by_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How far each month's figures had grown after every load.

    The summaries of loads stay in ``folder`` as ``month_summaries``. A later run reads only
    the files of loads that have none, so a repeated run counts nothing twice."""
    tables = LastingTables(spark, folder or scratch_path(spark, "months"))
    loads = files.file_first_seen(read_table(spark, tables_dir, "bucket_listings")).select(
        F.col("object_name").alias("source_file"), F.col("first_run_id").alias("run_id"))
    if tables.exists("month_summaries"):
        loads = loads.join(tables.read("month_summaries").select("run_id").distinct(), "run_id", "left_anti")
    first, second = (bind_raw_columns(yellow_rows(read_table(spark, tables_dir, name))) for name in ("landed_trips", "landed_trips_v2"))
    new = star.trip_columns(first.unionByName(second).join(loads, "source_file"), keep=("run_id",))
    return months.figures_by_load(tables.write(months.load_summaries(new), "month_summaries", mode="append"))
