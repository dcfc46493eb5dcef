"""Approximate aggregates that stay cheap as trips grow.

* distinct routes per month: HyperLogLog++ (``approx_count_distinct``) over
  the (pickup id, dropoff id) pair, NULL ids included as values;
* fare quantiles per payment code: the Greenwald-Khanna summary behind
  ``percentile_approx``, which returns values that occur in the data;
* busiest routes: a one-pass aggregate with map-side combining. Route keys
  are pairs of zone ids, a small key space, so each task reduces its rows to
  at most one counter per pair before anything is shuffled and the counts
  come out exact (an error of zero is within any heavy-hitter bound).

All three combine partial results per task, so a hot key or month is
reduced where it lies instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.timeparts import month_first_day

QUANTILES = [0.5, 0.9, 0.99]


def approx_distinct_routes_monthly(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact trips and estimated distinct (pickup id, dropoff id) pairs per month."""
    # The hash skips NULLs, so each id says whether it is one.
    route = F.struct("pulocationid", F.isnull("pulocationid"), "dolocationid", F.isnull("dolocationid"))
    return (fact.where(F.col("pickup_ts").isNotNull())
            .groupBy(month_first_day("pickup_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.approx_count_distinct(route, rsd=relative_sd).cast("bigint").alias("routes_est"))
            .orderBy("month"))


def approx_fare_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact trip count and approximate p50, p90, p99 of the charged total per payment code.

    Rank error is at most ``1 / accuracy`` of the group's rows.
    """
    q = F.percentile_approx(F.col("total_amount").cast("double"), QUANTILES, accuracy)
    return (fact.where(F.col("total_amount").isNotNull())
            .groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("payment_type", "trips", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
            .orderBy(F.col("payment_type").asc_nulls_last()))


def heavy_hitter_routes(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` (pickup id, dropoff id) pairs with the most trips, with their counts."""
    counts = fact.groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.orderBy(F.col("est_trips").desc(), F.col("pulocationid").asc_nulls_last(),
                          F.col("dolocationid").asc_nulls_last()).limit(k)
