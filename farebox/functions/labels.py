"""Labels and bands used by the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Fare bands on the charged total: exclusive upper edges and their labels.
FARE_BAND_EDGES = [10, 20, 30, 40]
FARE_BAND_LABELS = ["< $10", "$10-19", "$20-29", "$30-39", "$40+"]


def fare_band_order(amount) -> Column:
    """Band number 1-5 of a total amount (bands are half-open)."""
    a = _col(amount)
    expr = F.when(a < FARE_BAND_EDGES[0], F.lit(1))
    for i, edge in enumerate(FARE_BAND_EDGES[1:], start=2):
        expr = expr.when(a < edge, F.lit(i))
    return expr.otherwise(F.lit(len(FARE_BAND_EDGES) + 1)).cast("int")


# Periods of the day by pickup hour, inclusive ranges.
TIME_PERIODS = [("Morning Rush", 6, 9), ("Midday", 10, 16), ("Evening Rush", 17, 19), ("Night", 20, 23)]
DEFAULT_TIME_PERIOD = "Late Night/Early Morning"
TIME_PERIOD_LABELS = [p[0] for p in TIME_PERIODS] + [DEFAULT_TIME_PERIOD]


def time_period(hour) -> Column:
    h = _col(hour)
    label, lo, hi = TIME_PERIODS[0]
    expr = F.when(h.between(lo, hi), F.lit(label))
    for label, lo, hi in TIME_PERIODS[1:]:
        expr = expr.when(h.between(lo, hi), F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_TIME_PERIOD))


# Airport naming: the first name found in either zone name wins; any other
# zone whose name contains "airport" is an unnamed airport.
AIRPORT_NAMES = ["JFK", "LaGuardia", "Newark"]
AIRPORT_WORD = "airport"
AIRPORT_TRIP = "Airport Trip"
NON_AIRPORT_TRIP = "Non-Airport Trip"
OTHER_AIRPORT = "Other Airport"
NON_AIRPORT = "Non-Airport"
AIRPORT_NAME_LABELS = AIRPORT_NAMES + [OTHER_AIRPORT, NON_AIRPORT]


def contains_ci(text, word: str) -> Column:
    """Case-insensitive substring test; NULL text gives false."""
    return F.coalesce(F.lower(_col(text)).contains(word.lower()), F.lit(False))


def is_airport_name(zone_name) -> Column:
    return contains_ci(zone_name, AIRPORT_WORD)


def airport_trip_type(pickup_name, dropoff_name) -> Column:
    return F.when(is_airport_name(pickup_name) | is_airport_name(dropoff_name),
                  F.lit(AIRPORT_TRIP)).otherwise(F.lit(NON_AIRPORT_TRIP))


def airport_name(pickup_name, dropoff_name) -> Column:
    first, *rest = AIRPORT_NAMES
    expr = F.when(contains_ci(pickup_name, first) | contains_ci(dropoff_name, first), F.lit(first))
    for name in rest:
        expr = expr.when(contains_ci(pickup_name, name) | contains_ci(dropoff_name, name), F.lit(name))
    expr = expr.when(is_airport_name(pickup_name) | is_airport_name(dropoff_name), F.lit(OTHER_AIRPORT))
    return expr.otherwise(F.lit(NON_AIRPORT))


INTER_BOROUGH = "Inter-Borough"
SAME_BOROUGH = "Same-Borough"


def borough_trip_type(pickup_borough, dropoff_borough) -> Column:
    """'Inter-Borough' when the boroughs differ; NULL comparisons count as same."""
    return F.when(_col(pickup_borough) != _col(dropoff_borough), F.lit(INTER_BOROUGH)) \
        .otherwise(F.lit(SAME_BOROUGH))
