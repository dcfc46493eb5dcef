"""Report jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.models import landed, trips, zone_dim
from farebox.plans import forecast, reports, sketches, star
from farebox.session import read_table


def zone_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.zone_monthly_revenue(trips(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(trips(spark, tables_dir))


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix_by_month(trips(spark, tables_dir))


def passenger_count_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_count_mix(trips(spark, tables_dir))


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.refund_summary(trips(spark, tables_dir))


def surcharge_totals_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.surcharge_totals_monthly(trips(spark, tables_dir))


def daily_zone_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_zone_demand(trips(spark, tables_dir))


def route_volume_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.route_volume_all_pairs(trips(spark, tables_dir))


def revenue_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_vendor(trips(spark, tables_dir), star.dim_vendor(spark))


def revenue_by_ratecode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_ratecode(trips(spark, tables_dir), star.dim_ratecode(spark))


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_flow_matrix(trips(spark, tables_dir), zone_dim(spark, tables_dir))


def airport_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.airport_hourly_demand(trips(spark, tables_dir), zone_dim(spark, tables_dir))


def tip_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_rate_by_hour(trips(spark, tables_dir))


def unknown_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unknown_zone_ids(trips(spark, tables_dir), read_table(spark, tables_dir, "taxi_zones"))


def missing_trip_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_trip_dates(trips(spark, tables_dir))


def vendor_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_data_quality(star.stage_trips(landed(spark, tables_dir)))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.file_row_counts(landed(spark, tables_dir))


def approx_distinct_routes_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes_monthly(trips(spark, tables_dir))


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_fare_quantiles(trips(spark, tables_dir))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitter_routes(trips(spark, tables_dir))


def zone_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.zone_demand_forecast(reports.daily_zone_demand(trips(spark, tables_dir)))


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_total_mismatch(trips(spark, tables_dir))


def trip_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_speed_profile(trips(spark, tables_dir), zone_dim(spark, tables_dir))
