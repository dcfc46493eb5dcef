"""How each month's figures grow from load to load.

Every load leaves one small summary for each month it has trips of: counts, sums and two
sketches, of the distinct routes and of the totals. Summaries merge, so the figures after
any load come from them alone, and no trip is read after the load that brought it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import month_first_day
from farebox.plans import sqltext as q
from farebox.schemas import RAW_COLUMNS

#: 2 ** 14 registers: distinct routes are off by about 0.8%.
ROUTE_REGISTERS = 14
#: Ranks in the totals are off by well under half a percent.
TOTALS_KEPT = 1_000


def load_summaries(trips: DataFrame) -> DataFrame:
    """One row for each ``run_id`` and pickup month of ``trips``; trips without a pickup time are left out."""
    # The hash skips NULLs, so each id says whether it is one.
    route = F.xxhash64("pulocationid", F.isnull("pulocationid"), "dolocationid", F.isnull("dolocationid"))
    return trips.where("pickup_ts IS NOT NULL").groupBy("run_id", month_first_day("pickup_ts").alias("month")).agg(
        F.count("*").alias("new_trips"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.hll_sketch_agg(route, ROUTE_REGISTERS).alias("routes"),
        F.kll_sketch_agg_double(F.col("total_amount").cast("double"), TOTALS_KEPT).alias("totals"))


def figures_by_load(summaries: DataFrame) -> DataFrame:
    """Each load's new trips by month, beside the month's figures up to and including that load."""
    upto = Window.partitionBy("month").orderBy("run_id")
    merged = summaries.select(
        "run_id", "month", "new_trips", F.sum("new_trips").over(upto).alias("trips"),
        F.sum("revenue").over(upto).cast("decimal(22,2)").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("routes").over(upto)).alias("routes_est"),
        F.kll_merge_agg_double("totals").over(upto).alias("totals"))
    median = F.when(F.kll_sketch_get_n_double("totals") > 0, F.kll_sketch_get_quantile_double("totals", F.lit(0.5)))
    return merged.select("run_id", "month", "new_trips", "trips", "revenue", "routes_est", median.alias("median_total_est"))


_TRIPS = " UNION ALL ".join(
    f"SELECT {', '.join(c for c in RAW_COLUMNS if c in ('tpep_pickup_datetime', 'pulocationid', 'dolocationid'))}, "
    f"CAST(total_amount AS DECIMAL(12,2)) AS total_amount, source_file FROM {table}" for table in ("landed_trips", "landed_trips_v2"))

#: The exact figures, with the totals of each month in order.
EXACT_MONTH_FIGURES_SQL = f"""
WITH loads AS (SELECT object_name AS source_file, min(run_id) AS run_id FROM bucket_listings
               WHERE starts_with(object_name, 'yellow_') AND ends_with(object_name, '.parquet') GROUP BY 1),
t AS (SELECT run_id, CAST(date_trunc('month', {q.parse_time('tpep_pickup_datetime')}) AS DATE) AS month,
             pulocationid, dolocationid, total_amount FROM ({_TRIPS}) JOIN loads USING (source_file)),
n AS (SELECT run_id, month, count(*) AS new_trips FROM t WHERE month IS NOT NULL GROUP BY ALL)
SELECT n.run_id, n.month, n.new_trips, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       count(DISTINCT (coalesce(pulocationid, -1), coalesce(dolocationid, -1))) AS routes,
       list_sort(list(total_amount) FILTER (total_amount IS NOT NULL)) AS totals
FROM n JOIN t ON t.month = n.month AND t.run_id <= n.run_id GROUP BY ALL"""
