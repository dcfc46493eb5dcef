"""How long a trip will take, from what is known at its pickup.

A trip between two zones takes a mean time plus a term for each zone, all times a
factor for the weekday and hour. Terms and factors are learned in turn by least
squares over sums for each pair of zones and hour of the week; each update is one
grouped sum. Terms of rarely seen zones stay close to zero.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import LastingTables

PASSES = 4
#: Trips that the assumption of a usual zone or hour weighs as much as.
PRIOR_TRIPS = 1.0
#: Longer trips are meters left running and teach nothing.
LONGEST = 300

KEYS = {"pickup_terms": "pulocationid", "dropoff_terms": "dolocationid", "hour_factors": "hour_of_week"}
HOUR_OF_WEEK = "pickup_weekday_num * 24 + pickup_hour"


@dataclass
class Model:
    """The mean minutes of a trip, and tables of (key, value) by their names in ``KEYS``."""

    mean: float
    terms: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def stored(cls, tables: LastingTables) -> Model:
        """What an earlier ``fit`` left in ``tables``."""
        return cls(tables.read("mean_minutes").first()["mean"], {name: tables.read(name) for name in KEYS})

    def beside(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the learned values; unknown zones and hours count as usual ones."""
        usual = {"pickup_terms": 0.0, "dropoff_terms": 0.0, "hour_factors": 1.0}
        for name, key in KEYS.items():
            if name in self.terms:
                rows = rows.join(self.terms[name].withColumnRenamed("value", name), key, "left").fillna(usual[name], name)
            else:
                rows = rows.withColumn(name, F.lit(usual[name]))
        return rows.withColumn("mean", F.lit(self.mean))


def _least_squares(name: str) -> Column:
    """The value of ``name`` that fits a group of cells best, the other two kept."""
    n, s, mean, factor = (F.col(c) for c in ("trips", "minutes", "mean", "hour_factors"))
    if name == "hour_factors":
        base = mean + F.col("pickup_terms") + F.col("dropoff_terms")
        prior = PRIOR_TRIPS * F.max(mean * mean)
        return (F.sum(s * base) + prior) / (F.sum(n * base * base) + prior)
    other = F.col("dropoff_terms" if name == "pickup_terms" else "pickup_terms")
    return F.sum(factor * s - factor * factor * n * (mean + other)) / (F.sum(n * factor * factor) + PRIOR_TRIPS)


def fit(trips: DataFrame, tables: LastingTables) -> Model:
    """Learn from ``trips`` (zones, weekday, hour and ``minutes``); what is learned stays in ``tables``."""
    known = trips.where(F.col("minutes").between(0, LONGEST)).withColumn("hour_of_week", F.expr(HOUR_OF_WEEK))
    cells = tables.write(known.groupBy(*KEYS.values()).agg(
        F.count("*").alias("trips"), F.sum("minutes").cast("double").alias("minutes")), "duration_sums")
    # One row, with a mean of zero where there is nothing to learn from.
    mean = F.coalesce(F.sum("minutes") / F.sum("trips"), F.lit(0.0)).alias("mean")
    model = Model(tables.write(cells.agg(mean), "mean_minutes").first()["mean"])
    for _ in range(PASSES):
        for name in ("hour_factors", "pickup_terms", "dropoff_terms"):
            learned = model.beside(cells).groupBy(KEYS[name]).agg(_least_squares(name).alias("value"))
            model.terms[name] = tables.write(learned.coalesce(1), name)
    return model


def estimated(trips: DataFrame, model: Model) -> DataFrame:
    """``trips`` with ``est_minutes``, also for zones and hours that were never learned from."""
    minutes = (F.col("mean") + F.col("pickup_terms") + F.col("dropoff_terms")) * F.col("hour_factors")
    return model.beside(trips.withColumn("hour_of_week", F.expr(HOUR_OF_WEEK))).select(*trips.columns, minutes.alias("est_minutes"))
