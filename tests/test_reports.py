"""Operational reports against their reference SQL."""

from __future__ import annotations

import pytest

from farebox.jobs import reports as jobs
from farebox.plans import reports
from tests.compare import assert_same_rows, duck

CASES = [
    (jobs.zone_monthly_revenue, reports.ZONE_MONTHLY_REVENUE_SQL),
    (jobs.weekday_hour_profile, reports.WEEKDAY_HOUR_PROFILE_SQL),
    (jobs.payment_mix_by_month, reports.PAYMENT_MIX_BY_MONTH_SQL),
    (jobs.passenger_count_mix, reports.PASSENGER_COUNT_MIX_SQL),
    (jobs.refund_summary, reports.REFUND_SUMMARY_SQL),
    (jobs.surcharge_totals_monthly, reports.SURCHARGE_TOTALS_MONTHLY_SQL),
    (jobs.daily_zone_demand, reports.DAILY_ZONE_DEMAND_SQL),
    (jobs.route_volume_all_pairs, reports.ROUTE_VOLUME_ALL_PAIRS_SQL),
    (jobs.revenue_by_vendor, reports.REVENUE_BY_VENDOR_SQL),
    (jobs.revenue_by_ratecode, reports.REVENUE_BY_RATECODE_SQL),
    (jobs.borough_flow_matrix, reports.BOROUGH_FLOW_MATRIX_SQL),
    (jobs.airport_hourly_demand, reports.AIRPORT_HOURLY_DEMAND_SQL),
    (jobs.tip_rate_by_hour, reports.TIP_RATE_BY_HOUR_SQL),
    (jobs.unknown_zone_ids, reports.UNKNOWN_ZONE_IDS_SQL),
    (jobs.missing_trip_dates, reports.MISSING_TRIP_DATES_SQL),
    (jobs.vendor_data_quality, reports.VENDOR_DATA_QUALITY_SQL),
    (jobs.file_row_counts, reports.FILE_ROW_COUNTS_SQL),
    (jobs.fare_total_mismatch, reports.FARE_TOTAL_MISMATCH_SQL),
    (jobs.trip_speed_profile, reports.TRIP_SPEED_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_report_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
