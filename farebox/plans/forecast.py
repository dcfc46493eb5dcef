"""Next-day trip forecast per pickup zone from the whole daily zone history.

Two exponentially weighted means are blended equally: of all days, where a
day's weight halves every week, and of the target's weekday, where it halves
every second week. Days without trips count as 0. Both are grouped sums over
the daily series, so every day has its say and every zone gets a forecast.

The forecast day follows the last day in regular service: one with trips on most
days of the week up to it, and not hardly any beside that week's busiest day.
Stray future pickups cannot move it ahead, and the length of the history has no
part in it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_DECAY = 0.5 ** (1 / 7)
WEEK_DECAY = 0.5 ** (1 / 2)
SERVICE_DAYS = 4
SERVICE_SHARE = 0.01


def anchor_date(daily: DataFrame) -> dt.date | None:
    """The last day in regular service; None without dated trips.

    Where no day has enough days with trips before it, the last of those with most counts."""
    days = daily.where("trip_date IS NOT NULL AND trips > 0").groupBy("trip_date").agg(F.sum("trips").alias("trips"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ahead")
    weeks = days.select("trip_date", "trips", ahead).groupBy(F.date_add("trip_date", F.col("ahead")).alias("day")).agg(
        F.count("*").alias("days"), F.max("trips").alias("busiest"),
        F.sum(F.when(F.col("ahead") == 0, F.col("trips"))).alias("trips"))
    served = weeks.where(F.col("trips") >= SERVICE_SHARE * F.col("busiest"))
    return served.agg(F.max(F.struct(F.least("days", F.lit(SERVICE_DAYS)), "day"))["day"]).first()[0]


def _total_weight(decay: float, steps: int) -> float:
    """decay + decay**2 + ... over ``steps`` terms."""
    return decay * (1 - decay ** steps) / (1 - decay)


def zone_demand_forecast(daily: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Forecast trips per pickup zone for the day after ``as_of``.

    ``daily`` has one row per (pulocationid, trip_date) with ``trips``. Trips
    after ``as_of`` are no history, but their zones still get a row; NULL ids
    are a zone of their own.
    """
    spark = daily.sparkSession
    as_of = as_of or anchor_date(daily)
    if as_of is None:
        return spark.createDataFrame([], "pulocationid int, forecast_date date, trips_last_7d bigint, "
                                         "same_weekday_mean double, forecast_trips double")
    target = as_of + dt.timedelta(days=1)
    first = daily.agg(F.min("trip_date")).first()[0]
    days = max((target - first).days, 1)
    day = F.lit(target.isoformat()).cast("date")
    back = F.datediff(day, F.col("trip_date"))

    def weighted(decay: float, step: int):
        counted = (back >= step) & (back % step == 0)
        total = F.sum(F.when(counted, F.col("trips") * F.pow(F.lit(decay), back / step)).otherwise(0.0))
        return total / _total_weight(decay, max(days // step, 1))

    return daily.groupBy("pulocationid").agg(
        F.sum(F.when(back.between(1, 7), F.col("trips")).otherwise(0)).cast("bigint").alias("trips_last_7d"),
        weighted(DAY_DECAY, 1).alias("recent"), weighted(WEEK_DECAY, 7).alias("same_weekday_mean"),
    ).select("pulocationid", day.alias("forecast_date"), "trips_last_7d", "same_weekday_mean",
             ((F.col("recent") + F.col("same_weekday_mean")) / 2).alias("forecast_trips"),
             ).orderBy(F.col("pulocationid").asc_nulls_last())
