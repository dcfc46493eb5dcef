"""Changes to a stored fact when the landed rows behind it change.

The fact doesn't record which file a trip came from, and the same trip can land
more than once. Trips are therefore compared as a multiset: two are equal when all
19 raw columns are, NULL with NULL and text exactly, and only the number of copies
counts. Trips that stay keep their ids.

Equal trips have the same pickup minute. Minutes are few, however many trips there are,
so those of the trips concerned tell which part of a table has to be compared at all.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.timeparts import minutes_between, parse_trip_time
from farebox.operators.ids import number_rows
from farebox.plans.star import number_trips
from farebox.schemas import FACT_COLUMNS, RAW_COLUMNS
from farebox.session import Warehouse


def _pickup_minute(rows: DataFrame) -> Column:
    """Minutes since 1970; all unparsable pickups share one."""
    pickup = F.col("pickup_ts") if "pickup_ts" in rows.columns else parse_trip_time("tpep_pickup_datetime")
    return F.coalesce(minutes_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), pickup), F.lit(-1))


def near(rows: DataFrame, trips: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows picked up in the same minute as any of ``trips``, so all copies of these are among them.

    With ``how`` as ``left_anti``, all other rows."""
    minutes = trips.select(_pickup_minute(trips).alias("near_minute")).distinct()
    return rows.join(F.broadcast(minutes), _pickup_minute(rows) == F.col("near_minute"), how)


def copies_beyond(more: DataFrame, fewer: DataFrame) -> DataFrame:
    """The 19 raw columns and ``copies``: by how many rows ``more`` exceeds ``fewer``, where it does.

    Rows without pickup text are never in a fact and don't count."""
    return copy_changes(more, fewer).where("copies > 0")


def copy_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The 19 raw columns and ``copies`` of every trip whose number of rows differs: how many fewer there are ``after``."""
    signed = before.select(*RAW_COLUMNS, F.lit(1).alias("sign")).unionAll(after.select(*RAW_COLUMNS, F.lit(-1)))
    return (signed.where("tpep_pickup_datetime IS NOT NULL").groupBy(*RAW_COLUMNS)
            .agg(F.sum("sign").alias("copies")).where("copies != 0"))


def joining(copies: DataFrame, last_id: int) -> DataFrame:
    """``copies`` as new fact rows, numbered in trip order after ``last_id``."""
    rows = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return number_trips(rows.select(*RAW_COLUMNS), start=last_id)


def leaving(fact: DataFrame, copies: DataFrame) -> DataFrame:
    """For every trip in ``copies``, that many of its fact rows, those with the greatest ids.

    Ranks come from one numbering over all trips concerned, not from a window for
    each trip, so many thousand copies of one trip don't meet in one task. Call
    within ``temporary_copies`` and store the result there."""
    trips = Warehouse.fresh(fact.sparkSession, "leaving").write(
        copies.select(*[F.col(c).alias(f"gone_{c}") for c in RAW_COLUMNS], "copies",
                      F.monotonically_increasing_id().alias("trip")), "trips")
    same: Column = reduce(Column.__and__, [fact[c].eqNullSafe(trips[f"gone_{c}"]) for c in RAW_COLUMNS])
    times = trips.select(F.col("gone_tpep_pickup_datetime").alias("tpep_pickup_datetime"))
    found = near(fact, times).join(trips, same).select(*FACT_COLUMNS, "trip", "copies")
    placed = number_rows(found, ["trip", F.col("trip_id").desc()], id_col="place")
    first = placed.groupBy("trip").agg(F.min("place").alias("first"))
    return placed.join(first, "trip").where(F.col("place") - F.col("first") < F.col("copies")).select(*FACT_COLUMNS)


def staying(fact: DataFrame, removed: DataFrame) -> DataFrame:
    """``fact`` without its rows ``removed``, found by id among those near them."""
    beside = near(fact, removed).join(removed.select("trip_id"), "trip_id", "left_anti")
    return near(fact, removed, "left_anti").select(*FACT_COLUMNS).unionByName(beside.select(*FACT_COLUMNS))
