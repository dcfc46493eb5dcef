"""Refunds and the charges that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.ids import number_rows

#: A refund has these in common with its charge, NULL with NULL and text exactly.
SHARED = ("vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pulocationid", "dolocationid", "trip_distance")


def pair_refunds(fact: DataFrame) -> DataFrame:
    """(trip_id, trip_date, total_amount, charge_trip_id) of every trip with a negative total.

    Of equal trips, the first refund takes back the first charge, the second the second, and
    so on; a refund without a charge left has none. Places come from one numbering over all
    trips concerned, not from a window for each trip, so many copies of one trip don't meet
    in one task. Call within ``temporary_copies`` and store the result there."""
    trip = F.struct(*SHARED, F.abs("total_amount").alias("amount"))
    rows = fact.where("total_amount != 0").select(
        trip.alias("trip"), (F.col("total_amount") < 0).alias("refund"), "trip_id", "trip_date", "total_amount")
    refunded = rows.where("refund").select(F.col("trip").alias("refunded")).distinct()
    placed = number_rows(rows.join(refunded, rows["trip"].eqNullSafe(refunded["refunded"]), "left_semi"),
                         ["trip", "refund", "trip_id"], id_col="place")
    first = placed.groupBy(F.col("trip").alias("of"), F.col("refund").alias("kind")).agg(F.min("place").alias("first"))
    placed = placed.join(first, placed["trip"].eqNullSafe(first["of"]) & (placed["refund"] == first["kind"])).withColumn(
        "nth", F.col("place") - F.col("first"))
    charges = placed.where("NOT refund").select(
        F.col("trip").alias("charged"), F.col("nth").alias("charge_nth"), F.col("trip_id").alias("charge_trip_id"))
    refunds = placed.where("refund").select("trip", "nth", "trip_id", "trip_date", "total_amount")
    return refunds.join(charges, refunds["trip"].eqNullSafe(charges["charged"]) & (refunds["nth"] == charges["charge_nth"]),
                        "left").select("trip_id", "trip_date", "total_amount", "charge_trip_id")


def without_pairs(fact: DataFrame, pairs: DataFrame) -> DataFrame:
    """``fact`` without the refunds that found a charge, and without these charges."""
    gone = pairs.where("charge_trip_id IS NOT NULL").select(F.explode(F.array("trip_id", "charge_trip_id")).alias("trip_id"))
    return fact.join(gone, "trip_id", "left_anti").select(*fact.columns)
