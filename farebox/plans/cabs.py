"""Where cabs come in empty and where they leave empty.

After a dropoff a cab waits in the zone for a while, and each pickup takes the cab that
has waited longest. Cabs leave in the order they came, so a zone's whole state is one
number: how many of its cabs are gone, taken or driven off. A pickup changes that
number by a rule that only shifts it and keeps it between two bounds, and a chain of
such rules is one more rule of the same kind. Every hour of a zone is therefore reduced
to one rule on its own; a pass over the hours gives the state that each begins with,
and the hours are then counted side by side. No task sees more than the seconds of an
hour or the hours of a zone, however many trips a zone has.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import wall_seconds
from farebox.session import Warehouse

HOUR = 3600
#: Beyond any number of cabs.
FAR = 1 << 60


def _after(gone: Column, moment: Column) -> Column:
    """How many cabs are gone after a moment's pickups: those that waited too long, and those taken."""
    return F.least(F.greatest(gone, moment["left"]) + moment["pickups"], moment["come"])


def _hours(trips: DataFrame, wait: int) -> DataFrame:
    """(zone_id, hour, pickups, dropoffs, moments) with every second of the hour that has a pickup.

    A moment tells how many cabs have ``come`` and how many of these must have ``left``;
    cabs are counted from the start of the hour, those from before it below zero."""
    events = F.explode(F.array(
        F.struct(F.col("pulocationid").alias("zone_id"), wall_seconds("pickup_ts").alias("at"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.col("dolocationid").alias("zone_id"), wall_seconds("dropoff_ts").alias("at"), F.lit(0).alias("p"), F.lit(1).alias("d"))))
    valid = trips.where("dropoff_ts > pickup_ts AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
    seconds = (valid.select(events.alias("e")).groupBy("e.zone_id", "e.at").agg(F.sum("e.p").alias("p"), F.sum("e.d").alias("d"))
               .withColumn("hour", F.floor(F.col("at") / HOUR)))
    # Cabs that can still wait when the next hour begins are seen there as well.
    stays = (F.col("d") > 0) & (F.col("at") >= (F.col("hour") + 1) * HOUR - wait)
    seen = F.explode(F.array_compact(F.array(
        F.struct("hour", "p", "d", F.lit(0).cast("bigint").alias("before")),
        F.when(stays, F.struct((F.col("hour") + 1).alias("hour"), F.lit(0).cast("bigint").alias("p"),
                               F.lit(0).cast("bigint").alias("d"), F.col("d").alias("before"))))))
    here = Window.partitionBy("zone_id", "hour").orderBy("at")
    come = F.sum("d").over(here.rangeBetween(Window.unboundedPreceding, 0))
    waiting = F.sum(F.col("d") + F.col("before")).over(here.rangeBetween(-wait, 0))
    moment = F.struct("at", (come - waiting).alias("left"), come.alias("come"), F.col("p").alias("pickups"))
    return (seconds.select("zone_id", "at", seen.alias("s")).select("zone_id", "at", "s.*").withColumn("moment", moment)
            .groupBy("zone_id", "hour").agg(
                F.sum("p").alias("pickups"), F.sum("d").alias("dropoffs"),
                F.array_sort(F.collect_list(F.when(F.col("p") > 0, F.col("moment")))).alias("moments"))
            .where("pickups + dropoffs > 0"))


def _begin(hours: pd.DataFrame) -> pd.DataFrame:
    """The state that each hour of a zone begins with."""
    hours = hours.sort_values("hour")
    gone, begin = 0, []
    for shift, low, high, dropoffs in zip(hours["pickups"], hours["low"], hours["high"], hours["dropoffs"]):
        begin.append(gone)
        gone = min(max(gone + shift, low), high) - dropoffs
    return hours[["zone_id", "hour"]].assign(gone=begin)


def empty_cab_moves(trips: DataFrame, wait_minutes: int = 30) -> DataFrame:
    """(zone_id, hour_start, pickups, came_empty, dropoffs, left_empty) of each zone and hour with a pickup or dropoff.

    ``came_empty`` counts pickups for which no cab waited, ``left_empty`` the hour's dropoffs
    whose cab nobody took within ``wait_minutes`` (an hour at most), that last moment included.
    Trips without both zones, or that don't end after they begin, are left out."""
    if not 0 <= wait_minutes <= 60:
        raise ValueError("a cab waits for an hour at most")
    hours = Warehouse.fresh(trips.sparkSession, "cab-hours").write(_hours(trips, wait_minutes * 60), "hours")
    bound = {name: F.aggregate("moments", F.lit(start).cast("bigint"), _after) for name, start in (("low", -FAR), ("high", FAR))}
    begin = (hours.select("zone_id", "hour", "pickups", "dropoffs", *[c.alias(name) for name, c in bound.items()])
             .groupBy("zone_id").applyInPandas(_begin, "zone_id int, hour long, gone long"))

    def count(state: Column, moment: Column) -> Column:
        first, last = F.greatest(state["gone"], moment["left"]), _after(state["gone"], moment)
        earlier = F.least(last, F.lit(0)) - F.least(first, F.lit(0))
        return F.struct(last.alias("gone"), (state["taken"] + last - first).alias("taken"), (state["earlier"] + earlier).alias("earlier"))

    none = F.lit(0).cast("bigint")
    counted = hours.join(begin, ["zone_id", "hour"]).withColumn("c", F.aggregate(
        "moments", F.struct("gone", none.alias("taken"), none.alias("earlier")), count))
    # Cabs taken just after their hour count where they were dropped off.
    rows = F.explode(F.array_compact(F.array(
        F.struct("hour", "pickups", (F.col("pickups") - F.col("c.taken")).alias("came_empty"), "dropoffs",
                 (F.col("dropoffs") - F.col("c.taken") + F.col("c.earlier")).alias("left_empty")),
        F.when(F.col("c.earlier") > 0, F.struct(
            (F.col("hour") - 1).alias("hour"), none.alias("pickups"), none.alias("came_empty"), none.alias("dropoffs"),
            (-F.col("c.earlier")).alias("left_empty"))))))
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS int))")
    return (counted.select("zone_id", rows.alias("r")).select("zone_id", "r.*").groupBy("zone_id", "hour").agg(
        *[F.sum(c).alias(c) for c in ("pickups", "came_empty", "dropoffs", "left_empty")])
        .select("zone_id", start.alias("hour_start"), "pickups", "came_empty", "dropoffs", "left_empty"))
