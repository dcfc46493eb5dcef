"""How many trips are under way at once, hour by hour.

A sweep over pickups and dropoffs: each adds or takes away one trip, and the sum of
all changes so far is the number under way. Changes are summed by second, hour and
range of days, and each sum carries into the next finer one, so no task ever sees
more than the seconds of an hour, the hours of a range, or one row for each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import wall_seconds
from farebox.plans import sqltext as q

HOUR = 3600
RANGE_HOURS = 24 * 30


def trips_under_way_hourly(fact: DataFrame) -> DataFrame:
    """(hour_start, trips, peak_trips, mean_trips) of every hour with a trip under way.

    A trip is under way from its pickup up to, but not including, its dropoff. One that
    ends at the moment another begins doesn't overlap it."""
    ends = F.explode(F.array(F.struct(wall_seconds("pickup_ts").alias("at"), F.lit(1).alias("change")),
                             F.struct(wall_seconds("dropoff_ts").alias("at"), F.lit(-1).alias("change"))))
    seconds = (fact.where("dropoff_ts > pickup_ts").select(ends.alias("e")).select("e.*").groupBy("at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("begun"),
        F.count_if(F.col("change") < 0).alias("ended")).withColumn("hour", F.floor(F.col("at") / HOUR)))
    start, end = F.col("hour") * HOUR, (F.col("hour") + 1) * HOUR
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    hours = seconds.withColumn("so_far", so_far).groupBy("hour").agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun"), F.max("so_far").alias("highest"),
        F.sum(F.when(F.col("at") == start, F.col("ended")).otherwise(0)).alias("ended_at_start"),
        (F.min("at") > F.min(start)).alias("starts_as_before"),
        F.sum(F.col("change") * (end - F.col("at"))).alias("seconds"),
    ).withColumn("range", F.floor(F.col("hour") / RANGE_HOURS))
    ranges = hours.groupBy("range").agg(F.sum("change").alias("change"), F.min("hour").alias("first"))
    in_order = Window.orderBy("range")  # one row for each range
    ranges = ranges.select("range", F.sum("change").over(in_order).alias("upto"), F.col("change").alias("of_range"),
                           F.lead("first").over(in_order).alias("next_range"))
    within = Window.partitionBy("range").orderBy("hour")
    after = F.col("upto") - F.col("of_range") + F.sum("change").over(within)
    hours = hours.join(ranges, "range").withColumns(
        {"after": after, "before": after - F.col("change"), "next": F.coalesce(F.lead("hour").over(within), "next_range")})
    peak = F.greatest(F.col("before") + F.col("highest"), F.when(F.col("starts_as_before"), F.col("before")))
    this = F.struct("hour", (F.col("before") - F.col("ended_at_start") + F.col("begun")).alias("trips"),
                    peak.alias("peak_trips"), (F.col("before") * HOUR + F.col("seconds")).alias("seconds"))
    # Hours in which no trip begins or ends pass by with the same trips under way.
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1), F.transform(
        F.sequence(F.col("hour") + 1, F.col("next") - 1),
        lambda hour: F.struct(hour.alias("hour"), F.col("after").alias("trips"), F.col("after").alias("peak_trips"),
                              (F.col("after") * HOUR).alias("seconds"))))
    rows = hours.select(F.explode(F.concat(F.array(this), F.coalesce(quiet, F.array()))).alias("h")).where("h.trips > 0")
    return rows.select(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, CAST(h.hour AS int))").alias("hour_start"),
                       "h.trips", "h.peak_trips", (F.col("h.seconds") / float(HOUR)).alias("mean_trips"))


TRIPS_UNDER_WAY_HOURLY_SQL = q.with_fact("""t AS (
  SELECT pickup_ts AS p, dropoff_ts AS d FROM fact WHERE dropoff_ts > pickup_ts
), h AS (
  SELECT unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start, p, d FROM t
), e AS (
  SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS under_way
  FROM (SELECT p AS moment, 1 AS n FROM t UNION ALL SELECT d, -1 FROM t) GROUP BY moment
), g AS (
  SELECT hour_start, count(*) AS trips,
         sum(epoch(least(d, hour_start + INTERVAL 1 HOUR)) - epoch(greatest(p, hour_start))) / 3600 AS mean_trips
  FROM h GROUP BY hour_start
), m AS (SELECT date_trunc('hour', moment) AS hour_start, max(under_way) AS highest FROM e GROUP BY 1)""") + """
SELECT g.hour_start, g.trips, CAST(greatest(coalesce(m.highest, 0), coalesce(b.under_way, 0)) AS BIGINT) AS peak_trips, g.mean_trips
FROM g LEFT JOIN m USING (hour_start) ASOF LEFT JOIN e b ON g.hour_start >= b.moment"""
