"""What a trip should cost: a robust line over miles and minutes for each rate code.

Wrong charges and faulty meters must not bend the line, so it is fitted by
repeated weighted least squares: a trip counts less the further its fare lies from
the last line, and less the longer it is. A pass is one grouped sum over the trips,
and the line follows from the sums in closed form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.session import LastingTables

PASSES = 8
#: Dollars off the line at which a trip counts half.
SCALE = 1.0
#: Trips that a rate code needs for a line of its own; others share the line of all codes.
MIN_TRIPS = 50

LINE = ("per_trip", "per_mile", "per_minute")


def fare_rows(fact: DataFrame) -> DataFrame:
    """(trip_id, fare_amount, ratecodeid, miles, minutes) of the trips that a fare can be expected for."""
    return fact.where("fare_amount > 0 AND trip_distance >= 0 AND trip_duration_min >= 0").select(
        "trip_id", "fare_amount", "ratecodeid", F.col("trip_distance").cast("double").alias("miles"),
        F.col("trip_duration_min").cast("double").alias("minutes"))


def expected(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """``rows`` with ``expected_fare`` by the stored ``lines``; codes they lack follow the line of all codes."""
    def fare(line: Column) -> Column:
        return line["per_trip"] + line["per_mile"] * F.col("miles") + line["per_minute"] * F.col("minutes")

    own = lines.where("NOT shared").select(F.col("ratecodeid").alias("code"), F.struct(*LINE).alias("own"))
    shared = lines.where("shared").select(F.lit(True).alias("any"), F.struct(*LINE).alias("shared"))
    joined = (rows.join(own, rows["ratecodeid"].eqNullSafe(own["code"]), "left").withColumn("any", F.lit(True))
              .join(shared, "any", "left"))
    return joined.withColumn("expected_fare", F.coalesce(fare(F.col("own")), fare(F.col("shared")), F.lit(0.0))).select(
        *rows.columns, "expected_fare")


def _solved(sums: DataFrame) -> DataFrame:
    """The weighted least-squares line of each row of ``sums``, by Cramer's rule.

    Codes whose trips determine no line are left out; for all codes together the mean fare then stands for every trip."""
    columns = [["w", "wx", "wy"], ["wx", "wxx", "wxy"], ["wy", "wxy", "wyy"]]
    right = ["wf", "wfx", "wfy"]

    def determinant(m: list[list[str]]) -> Column:
        (a, b, c), (d, e, f), (g, h, i) = [[F.col(x) for x in column] for column in m]
        return a * (e * i - f * h) - d * (b * i - c * h) + g * (b * f - c * e)

    whole = determinant(columns)
    solvable = (F.col("n") >= MIN_TRIPS) & (whole > 1e-6 * F.col("w") * F.col("wxx") * F.col("wyy"))
    solved = [F.when(solvable, determinant([right if k == at else column for k, column in enumerate(columns)]) / whole)
              for at in range(3)]
    otherwise = [F.when(F.col("shared"), F.col("wf") / F.col("w")), F.lit(0.0), F.lit(0.0)]
    return sums.select("ratecodeid", "shared", *[
        F.coalesce(a, b).alias(name) for name, a, b in zip(LINE, solved, otherwise)]).where("per_trip IS NOT NULL")


def fit_lines(rows: DataFrame, tables: LastingTables) -> DataFrame:
    """(ratecodeid, shared, per_trip, per_mile, per_minute), kept as the table ``fare_lines``: a line for
    each rate code with enough trips among ``rows``, and one shared by all."""
    known = tables.write(rows.select("ratecodeid", F.col("fare_amount").cast("double").alias("f"), "miles", "minutes"), "fares")
    weight, lines = 1 / (1 + (F.col("miles") / 20) ** 2 + (F.col("minutes") / 60) ** 2), None
    w, x, y, f = (F.col(c) for c in ("weight", "miles", "minutes", "f"))
    terms = {"w": w, "wx": w * x, "wy": w * y, "wxx": w * x * x, "wxy": w * x * y, "wyy": w * y * y,
             "wf": w * f, "wfx": w * f * x, "wfy": w * f * y}
    for _ in range(PASSES):
        weighed = known.withColumn("weight", weight) if lines is None else expected(known, lines).withColumn(
            "weight", weight / (1 + ((f - F.col("expected_fare")) / SCALE) ** 2))
        sums = weighed.groupBy("ratecodeid").agg(F.count("*").alias("n"), *[F.sum(t).alias(n) for n, t in terms.items()])
        every = sums.agg(*[F.sum(c).alias(c) for c in ("n", *terms)]).select(F.lit(None).cast("int").alias("ratecodeid"), "*")
        lines = tables.write(_solved(sums.withColumn("shared", F.lit(False)).unionByName(
            every.withColumn("shared", F.lit(True)))).coalesce(1), "fare_lines")
    return lines
