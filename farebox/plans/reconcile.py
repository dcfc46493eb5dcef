"""Why the totals of the nine marts differ: what each leaves out, and for which reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import parse_trip_time
from farebox.plans import marts
from farebox.plans import sqltext as q
from farebox.plans.codes import PAYMENT_CODES
from farebox.session import Warehouse

PLACES = ("pulocationid", "dolocationid")
ROUTE = ("pu_zone", "do_zone", "pu_borough", "do_borough")


def _cells(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue for each pair of zones, with their labels, and each way that a mart can leave trips out."""
    amount = F.col("total_amount")
    cells = staged.groupBy(
        *PLACES, F.isnull("tpep_pickup_datetime").alias("no_pickup"),
        F.isnull(parse_trip_time("tpep_pickup_datetime")).alias("no_date"),
        (~F.coalesce(F.col("payment_type").isin([code for code, _ in PAYMENT_CODES]), F.lit(False))).alias("unknown_payment"),
        F.isnull(amount).alias("no_amount"), F.coalesce(amount < 0, F.lit(False)).alias("negative_amount"),
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    for key, role in zip(PLACES, ("pu", "do")):
        cells = cells.join(zones.select(
            F.col("location_id").alias(key), F.lit(True).alias(f"{role}_known"), F.col("zone_name").alias(f"{role}_zone"),
            F.col("borough").alias(f"{role}_borough"), F.col("service_zone").alias(f"{role}_service")), key, "left")
    return cells.withColumns({"no_pickup_zone": F.isnull("pu_known"), "no_zone": F.isnull("pu_known") | F.isnull("do_known")})


def _kept(cells: DataFrame, mart: DataFrame, name: str, **labels: str) -> DataFrame:
    """``cells`` with a flag ``name`` for those whose labels have a row in ``mart``."""
    groups = mart.select(*[F.col(c).alias(f"mart_{c}") for c in labels.values()]).distinct().withColumn(name, F.lit(True))
    same = reduce(Column.__and__, [cells[c].eqNullSafe(groups[f"mart_{m}"]) for c, m in labels.items()])
    return cells.join(groups, same, "left").select(*cells.columns, F.coalesce(name, F.lit(False)).alias(name))


def reconcile_marts(staged: DataFrame, zones: DataFrame, top_zones: DataFrame, top_routes: DataFrame,
                    heatmap: DataFrame, min_route_trips: int = 10) -> DataFrame:
    """(table_name, reason, trips, revenue): all staged rows by the first reason for which a mart leaves them out.

    Rows in a mart have the reason 'counted'. ``top_zones``, ``top_routes`` and ``heatmap``
    are the marts that keep only some of their groups."""
    cells = _cells(staged, zones)
    # Zones and routes are few, however many trips they have.
    route_trips = F.sum(F.when(~F.col("no_pickup") & ~F.col("no_zone"), F.col("trips"))).over(Window.partitionBy(*ROUTE))
    cells = cells.withColumn("rare_route", F.coalesce(route_trips < min_route_trips, F.lit(False)))
    cells = _kept(cells, top_zones, "top_zone", pu_zone="pickup_zone", pu_borough="borough", pu_service="service_zone")
    cells = _kept(cells, top_routes, "top_route", pu_zone="pickup_zone", do_zone="dropoff_zone",
                  pu_borough="pickup_borough", do_borough="dropoff_borough")
    cells = _kept(cells, heatmap, "busy_zone", pu_zone="pickup_zone")
    cells = Warehouse.fresh(staged.sparkSession, "reconcile").write(cells, "cells")
    reasons = {
        "mart_daily_summary": {"no_date": "no_date"},
        "mart_monthly_trends": {},
        "mart_peak_hours": {"no_date": "no_date"},
        "mart_revenue_by_payment": {"unknown_payment": "unknown_payment"},
        "mart_top_zones": {"unknown_zone": "no_pickup_zone", "beyond_limit": "NOT top_zone"},
        "mart_top_routes": {"unknown_zone": "no_zone", "below_minimum": "rare_route", "beyond_limit": "NOT top_route"},
        "mart_airport_summary": {"unknown_zone": "no_zone"},
        "mart_fare_bins": {"no_amount": "no_amount", "negative_amount": "negative_amount"},
        "mart_zone_hour_heatmap": {"no_date": "no_date", "unknown_zone": "no_pickup_zone", "below_minimum": "NOT busy_zone"},
    }

    def verdict(name: str) -> Column:
        cases = {"no_pickup": "no_pickup"} | reasons[name]
        first = F.coalesce(*[F.when(F.expr(test), F.lit(reason)) for reason, test in cases.items()], F.lit("counted"))
        return F.struct(F.lit(name).alias("table_name"), first.alias("reason"))

    each = cells.select("trips", "revenue", F.explode(F.array(*[verdict(name) for name in reasons])).alias("v"))
    return each.groupBy("v.table_name", "v.reason").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


_ROWS = """
SELECT s.*, s.tpep_pickup_datetime IS NULL AS no_pickup, {parsed} IS NULL AS no_date,
       p.location_id IS NULL AS no_pickup_zone, p.location_id IS NULL OR d.location_id IS NULL AS no_zone,
       EXISTS (FROM z WHERE (z.pickup_zone, z.borough, z.service_zone) IS NOT DISTINCT FROM (p.zone, p.borough, p.service_zone)) AS top_zone,
       EXISTS (FROM h WHERE h.pickup_zone = p.zone) AS busy_zone,
       EXISTS (FROM r WHERE (r.pickup_zone, r.dropoff_zone, r.pickup_borough, r.dropoff_borough) IS NOT DISTINCT FROM (p.zone, d.zone, p.borough, d.borough)) AS top_route,
       count(*) FILTER (s.tpep_pickup_datetime IS NOT NULL) OVER (PARTITION BY p.zone, d.zone, p.borough, d.borough) AS route_trips
FROM landed_trips s LEFT JOIN taxi_zones p ON s.pulocationid = p.location_id LEFT JOIN taxi_zones d ON s.dolocationid = d.location_id
WHERE starts_with(source_file, 'yellow_')""".format(parsed=q.parse_time("s.tpep_pickup_datetime"))

RECONCILE_MARTS_SQL = f"""
WITH z AS ({marts.TOP_ZONES_SQL}), r AS ({marts.TOP_ROUTES_SQL}), h AS (SELECT DISTINCT pickup_zone FROM ({marts.ZONE_HOUR_HEATMAP_SQL})),
t AS ({_ROWS}), v AS (
  SELECT 'mart_daily_summary' AS table_name, CASE WHEN no_date THEN 'no_date' END AS why, * FROM t UNION ALL
  SELECT 'mart_monthly_trends', NULL, * FROM t UNION ALL
  SELECT 'mart_peak_hours', CASE WHEN no_date THEN 'no_date' END, * FROM t UNION ALL
  SELECT 'mart_revenue_by_payment', CASE WHEN payment_type IS NULL OR payment_type NOT BETWEEN 1 AND 6 THEN 'unknown_payment' END, * FROM t UNION ALL
  SELECT 'mart_top_zones', CASE WHEN no_pickup_zone THEN 'unknown_zone' WHEN NOT top_zone THEN 'beyond_limit' END, * FROM t UNION ALL
  SELECT 'mart_top_routes', CASE WHEN no_zone THEN 'unknown_zone' WHEN route_trips < 10 THEN 'below_minimum' WHEN NOT top_route THEN 'beyond_limit' END, * FROM t UNION ALL
  SELECT 'mart_airport_summary', CASE WHEN no_zone THEN 'unknown_zone' END, * FROM t UNION ALL
  SELECT 'mart_fare_bins', CASE WHEN total_amount IS NULL THEN 'no_amount' WHEN total_amount < 0 THEN 'negative_amount' END, * FROM t UNION ALL
  SELECT 'mart_zone_hour_heatmap', CASE WHEN no_date THEN 'no_date' WHEN no_pickup_zone THEN 'unknown_zone' WHEN NOT busy_zone THEN 'below_minimum' END, * FROM t)
SELECT table_name, CASE WHEN no_pickup THEN 'no_pickup' ELSE coalesce(why, 'counted') END AS reason,
       count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM v GROUP BY ALL"""
