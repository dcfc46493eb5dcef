"""The nine marts against their reference SQL, at the scale where both volume
thresholds and both limits remove rows."""

from __future__ import annotations

import pytest

from farebox.jobs import models
from farebox.plans import marts
from tests.compare import assert_same_rows, duck

CASES = [
    (models.mart_daily_summary, marts.DAILY_SUMMARY_SQL, ()),
    (models.mart_monthly_trends, marts.MONTHLY_TRENDS_SQL, ()),
    (models.mart_peak_hours, marts.PEAK_HOURS_SQL, ()),
    (models.mart_revenue_by_payment, marts.REVENUE_BY_PAYMENT_SQL, ()),
    (models.mart_top_zones, marts.TOP_ZONES_SQL, ()),
    (models.mart_top_routes, marts.TOP_ROUTES_SQL, ()),
    (models.mart_airport_summary, marts.AIRPORT_SUMMARY_SQL, ()),
    (models.mart_fare_bins, marts.FARE_BINS_SQL, ("avg_fare_per_mile",)),
    (models.mart_zone_hour_heatmap, marts.ZONE_HOUR_HEATMAP_SQL, ()),
]


@pytest.mark.parametrize("job,sql,loose", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_reference_sql(spark, mid_dir, job, sql, loose):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir), sql, loose=loose)
