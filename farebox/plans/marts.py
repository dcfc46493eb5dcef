"""The nine analytical marts over the trip fact.

"Fare" in every mart is the charged total (``total_amount``, tip included).
Non-count metrics are rounded half away from zero to 2 places unless noted,
and a metric built from another output column uses its rounded value.

Money is carried as exact cents and converted to double only on output
(see ``farebox.functions.exact``). Every mart starts from additive partial
aggregates (``partial_sums``) of a small grain; dimensions, distinct counts and
windows only see those. The ``fact`` of a mart can therefore be the trips
themselves or partial aggregates stored by earlier loads.

Expressions that name only columns are kept once built: an hourly refresh plans
all marts each time, and making expressions takes longer than their jobs.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.exact import WIDE, cents, from_cents, round_ratio, rounded_cents, sum_cents
from farebox.functions.labels import (
    AIRPORT_NAMES, AIRPORT_TRIP, FARE_BAND_LABELS, NON_AIRPORT, NON_AIRPORT_TRIP, OTHER_AIRPORT,
    borough_trip_type, contains_ci, fare_band_order, is_airport_name, time_period,
)
from farebox.functions.timeparts import full_month_name, month_first_instant
from farebox.plans import sqltext as q

AMT, TIP, DIST, DUR = "total_amount", "tip_amount", "trip_distance", "trip_duration_min"


def _all() -> Window:
    """A window over every row of the (aggregated) frame."""
    return Window.partitionBy()


@cache
def _share(x: str, digits: int = 2) -> Column:
    """100 * x / sum(x) over every row of the frame, rounded."""
    return round_ratio(F.col(x) * 100, F.sum(x).over(_all()), digits)


def _sorted(df: DataFrame, *order) -> DataFrame:
    """Sort a mart's rows in one partition.

    Mart outputs are bounded by days, hours, zones or a limit, never by the
    trips, so one sorted partition avoids the range shuffle (and its
    sampling job) a global sort would add.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


@cache
def _money(c: str) -> Column:
    return from_cents(F.col(c))


@cache
def _mean(total: str, count: str) -> Column:
    return from_cents(rounded_cents(total, count))


@cache
def _hundredths(c: str) -> Column:
    return F.col(c).cast("double") / 100.0


# --------------------------------------------------- partial aggregates

#: Grains that serve every mart. Days, hours, zones and pairs of zones are few, however many
#: trips there are; all four together would have nearly as many cells as there are trips.
PLACE_KEYS = ("trip_date", "pickup_hour", "pulocationid")
ROUTE_KEYS = ("pulocationid", "dolocationid")
DROPOFF_KEYS = ("trip_date", "dolocationid")
FARE_KEYS = ("payment_type", "fare_bin_order")
#: What no mart needs by place. That grain has by far the most cells, so they don't carry it.
NOT_BY_PLACE = ("s_amt2", "s_cctip", "c_cctip", "s_mile", "c_mile", "max_pickup")


@cache
def _first_sums() -> list[Column]:
    """Sums, counts and extremes of trips, money in cents."""
    amount = cents(F.col(AMT))
    per_mile = F.when(F.col(DIST) > 0, F.col(AMT) / F.col(DIST))
    card_tip = F.when(F.col("payment_type") == 1, F.col(TIP)).otherwise(F.lit(0).cast("decimal(12,2)"))
    return [
        F.count(F.lit(1)).alias("trips"),
        sum_cents(AMT).alias("s_amt"), F.count(AMT).alias("c_amt"), F.sum(amount * amount).alias("s_amt2"),
        cents(F.min(AMT)).alias("min_amt"), cents(F.max(AMT)).alias("max_amt"),
        sum_cents(DIST).alias("s_dist"), F.count(DIST).alias("c_dist"),
        F.sum(DUR).cast(WIDE).alias("s_dur"), F.count(DUR).alias("c_dur"),
        sum_cents(TIP).alias("s_tip"), F.count(TIP).alias("c_tip"),
        sum_cents(card_tip).alias("s_cctip"), F.count(card_tip).alias("c_cctip"),
        F.sum(per_mile).alias("s_mile"), F.count(per_mile).alias("c_mile"),
        F.max("pickup_ts").alias("max_pickup"),
    ]


#: How each aggregate is summed up further.
_AGAIN = dict.fromkeys(("trips", "s_amt", "c_amt", "s_amt2", "s_dist", "c_dist", "s_dur", "c_dur", "s_tip", "c_tip",
                        "s_cctip", "c_cctip", "s_mile", "c_mile"), F.sum) | {
    "min_amt": F.min, "max_amt": F.max, "max_pickup": F.max}


@cache
def _summed_again(*without: str) -> list[Column]:
    """The same aggregates over rows that hold them already, apart from those ``without``."""
    return [again(c).alias(c) for c, again in _AGAIN.items() if c not in without]


def with_fare_band(fact: DataFrame) -> DataFrame:
    """``fact`` with ``fare_bin_order``, which is NULL for negative and NULL totals."""
    return fact.withColumn("fare_bin_order", F.when(F.col(AMT) >= 0, fare_band_order(AMT)))


def partial_sums(fact: DataFrame, *keys: str) -> DataFrame:
    """Additive aggregates per ``keys``, from trips or from stored aggregates of a finer grain.

    Columns that a mart doesn't use are pruned by Spark. Dropoffs are only counted."""
    if keys == DROPOFF_KEYS:
        return fact.groupBy(*keys).agg((F.sum("trips") if "trips" in fact.columns else F.count("*")).alias("trips"))
    if "trips" in fact.columns:
        return fact.groupBy(*keys).agg(*_summed_again(*[c for c in _AGAIN if c not in fact.columns]))
    if "fare_bin_order" in keys:
        fact = with_fare_band(fact)
    sums = fact.groupBy(*keys).agg(*_first_sums())
    return sums.drop(*NOT_BY_PLACE) if keys == PLACE_KEYS else sums


def sums_without(sums: DataFrame, left: DataFrame, removed: DataFrame, *keys: str) -> DataFrame:
    """``sums`` per ``keys`` of a fact after the rows ``removed`` left it and those in ``left`` stayed.

    Extremes can't be taken back, so cells that lost a trip are summed anew, for all hours of the day; others are kept."""
    cells = [k for k in keys if k != "pickup_hour"]
    # Days and zones bound these cells, which Spark can't tell from the number of trips behind them.
    touched = F.broadcast(with_fare_band(removed).select(*[F.col(k).alias(f"touched_{k}") for k in cells]).distinct())

    def same(df: DataFrame) -> Column:
        return reduce(Column.__and__, [df[k].eqNullSafe(touched[f"touched_{k}"]) for k in cells])

    left = with_fare_band(left)
    anew = partial_sums(left.join(touched, same(left), "left_semi"), *keys)
    return sums.join(touched, same(sums), "left_anti").unionByName(anew)


@cache
def _means() -> dict[str, Column]:
    return {
        "rev_c": F.col("s_amt"),
        "tips_c": F.col("s_tip"),
        "fare_c": rounded_cents("s_amt", "c_amt"),
        "dist_c": rounded_cents("s_dist", "c_dist"),
        "dur_h": rounded_cents(F.col("s_dur") * 100, "c_dur"),
        "tip_c": rounded_cents("s_tip", "c_tip"),
    }


def _with_means(sums: DataFrame) -> DataFrame:
    """Adds revenue, tips and means, rounded to whole cents or hundredths."""
    return sums.withColumns(_means())


# ------------------------------------------------------------ M1 daily


def daily_summary(fact: DataFrame, dates: DataFrame, dropoffs: DataFrame | None = None) -> DataFrame:
    """Daily metrics with 7-row moving averages and day/week changes.

    ``dropoffs`` has the dropoff zones of each day, if ``fact`` is summed without them.

    Lags and moving windows count rows, not calendar days, so a day with no
    trips shifts them.
    """
    # Each cell is one zone of a day, so counting cells counts zones.
    reached = partial_sums(fact if dropoffs is None else dropoffs, *DROPOFF_KEYS).groupBy("trip_date").agg(
        F.count("dolocationid").alias("unique_dropoff_zones"))
    daily = _with_means(partial_sums(fact, "trip_date", "pulocationid").groupBy("trip_date").agg(
        *_summed_again(*NOT_BY_PLACE), F.count("pulocationid").alias("unique_pickup_zones"),
    )).withColumnRenamed("trips", "total_trips").join(reached, "trip_date")
    d = dates.select("date_id", "date", "day_name", "day_of_week", "is_weekend", "month_name", "year", "quarter")
    joined = daily.join(d, daily["trip_date"] == d["date_id"], "inner")
    w = Window.orderBy("trip_date")
    w7 = w.rowsBetween(-6, 0)
    prev = F.lag("total_trips", 1).over(w)
    week = F.lag("total_trips", 7).over(w)
    return joined.select(
        "trip_date", "date", "day_name", "day_of_week", "is_weekend", "month_name", "year", "quarter",
        F.col("total_trips").cast("bigint").alias("total_trips"),
        _money("rev_c").alias("total_revenue"),
        _money("fare_c").alias("avg_fare"),
        _money("dist_c").alias("avg_distance"),
        _hundredths("dur_h").alias("avg_duration_min"),
        _money("tips_c").alias("total_tips"),
        _money("tip_c").alias("avg_tip"),
        F.col("unique_pickup_zones").cast("bigint"),
        F.col("unique_dropoff_zones").cast("bigint"),
        _money("min_amt").alias("min_fare"),
        _money("max_amt").alias("max_fare"),
        round_ratio(F.sum("total_trips").over(w7), F.count("total_trips").over(w7), 0).alias("trips_7day_avg"),
        round_ratio(F.sum("rev_c").over(w7), F.count("rev_c").over(w7) * 100, 2).alias("revenue_7day_avg"),
        prev.cast("bigint").alias("prev_day_trips"),
        from_cents(F.lag("rev_c", 1).over(w)).alias("prev_day_revenue"),
        round_ratio((F.col("total_trips") - prev) * 100, prev, 1).alias("trips_dod_change_pct"),
        week.cast("bigint").alias("same_day_last_week_trips"),
        round_ratio((F.col("total_trips") - week) * 100, week, 1).alias("trips_wow_change_pct"),
        round_ratio(F.col("rev_c"), F.col("total_trips") * 100, 2).alias("revenue_per_trip"),
    ).transform(lambda d: _sorted(d, "trip_date"))


# ---------------------------------------------------------- M2 monthly


def monthly_trends(fact: DataFrame, dropoffs: DataFrame | None = None) -> DataFrame:
    """Monthly metrics, month-over-month changes and running totals.

    ``dropoffs`` has the dropoff zones of each day, if ``fact`` is summed without them.

    Every fact row counts; unparsable pickups form one NULL month, last.
    """
    reached = partial_sums(fact if dropoffs is None else dropoffs, *DROPOFF_KEYS).groupBy(
        month_first_instant("trip_date").alias("of")).agg(F.count_distinct("dolocationid").alias("unique_dropoff_locations"))
    daily = partial_sums(fact, "trip_date", "pulocationid")
    monthly = _with_means(daily.groupBy(month_first_instant("trip_date").alias("month")).agg(
        *_summed_again(*NOT_BY_PLACE),
        F.count_distinct("trip_date").alias("operating_days"),
        F.count_distinct("pulocationid").alias("unique_pickup_locations"),
    )).withColumnRenamed("trips", "total_trips")
    monthly = monthly.join(reached, monthly["month"].eqNullSafe(reached["of"]))
    w = Window.orderBy(F.col("month").asc_nulls_last())
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_trips = F.lag("total_trips", 1).over(w)
    prev_rev = F.lag("rev_c", 1).over(w)
    return monthly.select(
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("month_num"),
        F.date_format("month", "yyyy-MM").alias("year_month"),
        full_month_name("month").alias("month_name"),
        F.col("total_trips").cast("bigint"),
        _money("rev_c").alias("total_revenue"),
        _money("fare_c").alias("avg_fare"),
        _money("dist_c").alias("avg_distance"),
        _hundredths("dur_h").alias("avg_duration"),
        _money("tips_c").alias("total_tips"),
        _money("tip_c").alias("avg_tip"),
        round_ratio(F.col("total_trips"), F.col("operating_days"), 0).alias("avg_daily_trips"),
        round_ratio(F.col("rev_c"), F.col("operating_days") * 100, 2).alias("avg_daily_revenue"),
        F.col("unique_pickup_locations").cast("bigint"),
        F.col("unique_dropoff_locations").cast("bigint"),
        prev_trips.cast("bigint").alias("prev_month_trips"),
        from_cents(prev_rev).alias("prev_month_revenue"),
        round_ratio((F.col("total_trips") - prev_trips) * 100, prev_trips, 1).alias("trips_mom_change_pct"),
        round_ratio((F.col("rev_c") - prev_rev) * 100, prev_rev, 1).alias("revenue_mom_change_pct"),
        F.sum("total_trips").over(run).cast("bigint").alias("cumulative_trips"),
        from_cents(F.sum("rev_c").over(run)).alias("cumulative_revenue"),
    ).transform(lambda d: _sorted(d, F.col("month").asc_nulls_last()))


# ------------------------------------------------------- M3 peak hours


def peak_hours(fact: DataFrame, dates: DataFrame, percentile: float = 0.75) -> DataFrame:
    """Hour-of-day profile split by weekday and weekend, with a peak flag.

    Cells are (hour, weekend flag); hourly averages weight the two cells
    equally whatever their volume. An hour is a peak when its trips reach
    the interpolated ``percentile`` of hourly trips.
    """
    by_day = partial_sums(fact, "trip_date", "pickup_hour")
    d = dates.select("date_id", "is_weekend")
    cells = _with_means(by_day.join(d, by_day["trip_date"] == d["date_id"], "inner")
                        .groupBy("pickup_hour", "is_weekend").agg(*_summed_again(*NOT_BY_PLACE)))
    wd = ~F.col("is_weekend")
    we = F.col("is_weekend")
    hourly = cells.groupBy("pickup_hour").agg(
        F.sum("trips").alias("total_trips"),
        F.sum(F.when(wd, F.col("trips")).otherwise(0)).alias("weekday_trips"),
        F.sum(F.when(we, F.col("trips")).otherwise(0)).alias("weekend_trips"),
        F.max(F.when(wd, F.col("fare_c"))).alias("wd_fare_c"),
        F.max(F.when(we, F.col("fare_c"))).alias("we_fare_c"),
        F.sum("fare_c").alias("s_fare"), F.count("fare_c").alias("c_fare"),
        F.sum("dist_c").alias("s_dist"), F.count("dist_c").alias("c_dist"),
        F.sum("dur_h").alias("s_dur"), F.count("dur_h").alias("c_dur"),
        F.sum("rev_c").alias("rev_c"),
    )
    return hourly.select(
        "pickup_hour",
        time_period("pickup_hour").alias("time_period"),
        F.col("total_trips").cast("bigint"),
        F.col("weekday_trips").cast("bigint"),
        F.col("weekend_trips").cast("bigint"),
        _share("total_trips").alias("pct_of_daily_trips"),
        (F.col("total_trips") >= F.percentile("total_trips", percentile).over(_all())).alias("is_peak_hour"),
        round_ratio(F.col("s_fare"), F.col("c_fare") * 100, 2).alias("avg_fare"),
        _money("wd_fare_c").alias("weekday_avg_fare"),
        _money("we_fare_c").alias("weekend_avg_fare"),
        _money("rev_c").alias("total_revenue"),
        _share("rev_c").alias("pct_of_daily_revenue"),
        round_ratio(F.col("s_dist"), F.col("c_dist") * 100, 2).alias("avg_distance"),
        round_ratio(F.col("s_dur"), F.col("c_dur") * 100, 2).alias("avg_duration"),
        round_ratio(F.col("total_trips"), F.max("total_trips").over(_all()), 3).alias("demand_intensity"),
    ).transform(lambda d: _sorted(d, "pickup_hour"))


# --------------------------------------------------- M4 payment method


def revenue_by_payment(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Volume, revenue and tips per payment method.

    Tips are reported for card payments (code 1) only; other codes show 0.
    Codes outside the payment dimension drop out.
    """
    per_code = _with_means(partial_sums(fact, "payment_type")).withColumnRenamed("trips", "trip_count")
    joined = per_code.join(payments, "payment_type", "inner")
    card = F.col("payment_type") == 1
    return joined.select(
        "payment_desc",
        "payment_type",
        F.col("trip_count").cast("bigint"),
        _share("trip_count").alias("pct_of_trips"),
        F.dense_rank().over(Window.orderBy(F.col("trip_count").desc())).alias("popularity_rank"),
        _money("rev_c").alias("total_revenue"),
        _share("rev_c").alias("pct_of_revenue"),
        _money("fare_c").alias("avg_fare"),
        F.when(card, _money("tips_c")).otherwise(F.lit(0.0)).alias("total_tips"),
        F.when(card, _money("tip_c")).otherwise(F.lit(0.0)).alias("avg_tip"),
        F.when(card & (F.col("fare_c") > 0), round_ratio(F.col("tip_c") * 100, F.col("fare_c"), 2))
         .otherwise(F.lit(0.0)).alias("tip_pct"),
        _money("dist_c").alias("avg_distance"),
        _hundredths("dur_h").alias("avg_duration"),
        F.when(F.col("dist_c") > 0, round_ratio(F.col("fare_c"), F.col("dist_c"), 2)).alias("revenue_per_mile"),
    ).transform(lambda d: _sorted(d, F.col("total_revenue").desc_nulls_first(), "payment_type"))


# ---------------------------------------------------------- M5 top zones


def top_zones(fact: DataFrame, zones: DataFrame, k: int = 20, routes: DataFrame | None = None) -> DataFrame:
    """The ``k`` pickup zones earning the most revenue.

    Zones are grouped by their labels, so ids sharing all three labels
    merge; distinct counts use ids and dates, never sums of per-id counts.
    Shares and ranks cover all zones before the cut. ``routes`` has the pairs
    of zones, if ``fact`` is summed without dropoff zones.
    """
    z = zones.select(F.col("location_id").alias("pulocationid"),
                     F.col("zone_name").alias("pickup_zone"), "borough", "service_zone")
    names = ("pickup_zone", "borough", "service_zone")
    pairs = (fact if routes is None else routes).select(*ROUTE_KEYS).distinct().join(z, "pulocationid")
    reached = pairs.groupBy(*[F.col(c).alias(f"of_{c}") for c in names]).agg(
        F.count_distinct("dolocationid").alias("unique_destinations"))
    cells = partial_sums(fact, "trip_date", "pulocationid").join(z, "pulocationid")
    g = _with_means(cells.groupBy(*names).agg(
        *_summed_again(*NOT_BY_PLACE), F.count_distinct("trip_date").alias("active_days"),
    )).withColumnRenamed("trips", "trip_count")
    g = g.join(reached, reduce(Column.__and__, [g[c].eqNullSafe(reached[f"of_{c}"]) for c in names]))
    labels = [F.col("pickup_zone").asc_nulls_last(), F.col("borough").asc_nulls_last(),
              F.col("service_zone").asc_nulls_last()]

    def rank_by(c: str) -> Column:
        return F.row_number().over(Window.orderBy(F.col(c).desc_nulls_first(), *labels))

    ranked = g.select(
        "pickup_zone", "borough", "service_zone",
        F.col("trip_count").cast("bigint"),
        _share("trip_count").alias("pct_of_total_trips"),
        _money("rev_c").alias("total_revenue"),
        _share("rev_c").alias("pct_of_total_revenue"),
        _money("fare_c").alias("avg_fare"),
        rank_by("rev_c").alias("revenue_rank"),
        rank_by("trip_count").alias("volume_rank"),
        rank_by("fare_c").alias("avg_fare_rank"),
        _money("dist_c").alias("avg_distance"),
        _hundredths("dur_h").alias("avg_duration"),
        round_ratio(F.col("rev_c"), F.col("active_days") * 100, 2).alias("avg_daily_revenue"),
        round_ratio(F.col("trip_count"), F.col("active_days"), 1).alias("avg_daily_trips"),
        F.col("unique_destinations").cast("bigint"),
        _money("tip_c").alias("avg_tip"),
        round_ratio(F.col("tip_c") * 100, F.col("fare_c"), 2).alias("tip_pct"),
    )
    return _sorted(ranked.where(F.col("revenue_rank") <= k), "revenue_rank")


# ------------------------------------------------- routes (M6, M7)


def _zone_roles(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    pu = zones.select(F.col("location_id").alias("pulocationid"),
                      F.col("zone_name").alias("pu_zone"), F.col("borough").alias("pu_borough"))
    do = zones.select(F.col("location_id").alias("dolocationid"),
                      F.col("zone_name").alias("do_zone"), F.col("borough").alias("do_borough"))
    return pu, do


def _stddev_from_sums(n: Column, s1: Column, s2: Column) -> Column:
    var_num = (n.cast(WIDE) * s2 - s1 * s1).cast("double")
    var_den = (n.cast(WIDE) * (n.cast(WIDE) - 1)).cast("double")
    return F.when(n > 1, F.floor(F.sqrt(var_num / var_den) + 0.5).cast(WIDE))


# -------------------------------------------------------- M6 top routes


def top_routes(fact: DataFrame, zones: DataFrame, min_trips: int = 10, k: int = 100) -> DataFrame:
    """The ``k`` busiest directed zone-to-zone routes with at least ``min_trips``.

    Routes are grouped by zone names and boroughs; shares and dense ranks
    cover only the routes that pass the volume threshold.
    """
    pu, do = _zone_roles(zones)
    cells = partial_sums(fact, "pulocationid", "dolocationid")
    named = cells.join(pu, "pulocationid").join(do, "dolocationid")
    g = (named.groupBy("pu_zone", "do_zone", "pu_borough", "do_borough").agg(*_summed_again())
         .where(F.col("trips") >= min_trips))
    fare_c = rounded_cents(F.col("s_amt"), F.col("c_amt"))
    out = g.select(
        F.col("pu_zone").alias("pickup_zone"),
        F.col("do_zone").alias("dropoff_zone"),
        F.col("pu_borough").alias("pickup_borough"),
        F.col("do_borough").alias("dropoff_borough"),
        F.col("trips").cast("bigint").alias("trip_count"),
        from_cents(fare_c).alias("avg_total_amount"),
        _mean("s_dist", "c_dist").alias("avg_distance_miles"),
        (rounded_cents(F.col("s_dur") * 100, F.col("c_dur")).cast("double") / 100.0).alias("avg_duration_min"),
        from_cents(F.col("s_amt")).alias("total_revenue"),
        _mean("s_tip", "c_tip").alias("avg_tip"),
        from_cents(_stddev_from_sums(F.col("c_amt"), F.col("s_amt"), F.col("s_amt2"))).alias("fare_stddev"),
        from_cents(F.col("min_amt")).alias("min_fare"),
        from_cents(F.col("max_amt")).alias("max_fare"),
        borough_trip_type("pu_borough", "do_borough").alias("trip_type"),
        _share("trips").alias("pct_of_total_trips"),
        _share("s_amt").alias("pct_of_total_revenue"),
        F.dense_rank().over(Window.orderBy(F.col("trips").desc())).alias("popularity_rank"),
        F.dense_rank().over(Window.orderBy(F.col("s_amt").desc_nulls_first())).alias("revenue_rank"),
    )
    order = [F.col("trip_count").desc(), F.col("pickup_zone").asc_nulls_last(),
             F.col("dropoff_zone").asc_nulls_last(), F.col("pickup_borough").asc_nulls_last(),
             F.col("dropoff_borough").asc_nulls_last()]
    return out.orderBy(*order).limit(k)


# ------------------------------------------------------ M7 airports


def zone_airport_flags(zones: DataFrame) -> DataFrame:
    """Per zone id: whether its name mentions an airport and which one.

    Pattern matching runs once per zone rather than once per trip.
    """
    cols = [F.col("location_id"), is_airport_name("zone_name").alias("is_airport")]
    cols += [contains_ci("zone_name", name).alias(f"has_{i}") for i, name in enumerate(AIRPORT_NAMES)]
    return zones.select(*cols)


def airport_labels(pu_prefix: str = "pu_", do_prefix: str = "do_") -> tuple[Column, Column]:
    """(trip_type, airport_name) from the pickup and dropoff zone flags."""
    any_air = F.col(f"{pu_prefix}is_airport") | F.col(f"{do_prefix}is_airport")
    trip_type = F.when(any_air, F.lit(AIRPORT_TRIP)).otherwise(F.lit(NON_AIRPORT_TRIP))
    name = None
    for i, label in enumerate(AIRPORT_NAMES):
        cond = F.col(f"{pu_prefix}has_{i}") | F.col(f"{do_prefix}has_{i}")
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
    name = name.when(any_air, F.lit(OTHER_AIRPORT)).otherwise(F.lit(NON_AIRPORT))
    return trip_type, name


def _prefixed_flags(zones: DataFrame, key: str, prefix: str) -> DataFrame:
    flags = zone_airport_flags(zones)
    return flags.select(F.col("location_id").alias(key),
                        *[F.col(c).alias(prefix + c) for c in flags.columns if c != "location_id"])


def airport_summary(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport trips against all other trips, split by airport.

    A trip touching two airports counts once, under the first airport name
    in the fixed order. The card tip averages over all of a group's trips,
    counting non-card trips as 0.
    """
    cells = partial_sums(fact, "pulocationid", "dolocationid")
    named = (cells.join(_prefixed_flags(zones, "pulocationid", "pu_"), "pulocationid")
             .join(_prefixed_flags(zones, "dolocationid", "do_"), "dolocationid"))
    trip_type, name = airport_labels()
    g = named.groupBy(trip_type.alias("trip_type"), name.alias("airport_name")).agg(*_summed_again())
    return g.select(
        "trip_type", "airport_name",
        F.col("trips").cast("bigint").alias("trip_count"),
        _mean("s_amt", "c_amt").alias("avg_fare"),
        _mean("s_dist", "c_dist").alias("avg_distance_miles"),
        (rounded_cents(F.col("s_dur") * 100, F.col("c_dur")).cast("double") / 100.0).alias("avg_duration_min"),
        _mean("s_tip", "c_tip").alias("avg_tip"),
        _mean("s_cctip", "c_cctip").alias("avg_credit_card_tip"),
        from_cents(F.col("s_amt")).alias("total_revenue"),
        _share("trips").alias("pct_of_all_trips"),
    ).transform(lambda d: _sorted(d, "trip_type", "airport_name"))


# ------------------------------------------------------- M8 fare bands


def fare_bins(fact: DataFrame) -> DataFrame:
    """Trips and revenue over five charged-total bands (negative and NULL
    totals are left out)."""
    bands = partial_sums(fact, "fare_bin_order").where(F.col("fare_bin_order").isNotNull())
    g = _with_means(bands).withColumns({
        "trip_count": F.col("trips"),
        "fare_bin": F.element_at(F.array(*[F.lit(b) for b in FARE_BAND_LABELS]), F.col("fare_bin_order")),
        "avg_fare_per_mile": F.round(F.col("s_mile") / F.col("c_mile"), 2).cast("double"),
    })
    return g.select(
        "fare_bin", "fare_bin_order",
        F.col("trip_count").cast("bigint"),
        _share("trip_count").alias("pct_of_trips"),
        _money("rev_c").alias("total_revenue"),
        _share("rev_c").alias("pct_of_revenue"),
        _money("fare_c").alias("avg_fare"),
        _money("dist_c").alias("avg_distance_miles"),
        _hundredths("dur_h").alias("avg_duration_min"),
        _money("tip_c").alias("avg_tip"),
        "avg_fare_per_mile",
    ).transform(lambda d: _sorted(d, "fare_bin_order"))


# ---------------------------------------------------- M9 zone-hour heatmap


def zone_hour_heatmap(fact: DataFrame, zones: DataFrame, dates: DataFrame,
                      min_zone_trips: int = 100, percentile: float = 0.9) -> DataFrame:
    """Pickup demand by zone name, hour and weekend flag for busy zones.

    Per-zone windows pool every observed cell of the zone name (boroughs
    included); cells without trips do not exist and count nowhere.
    """
    counts = partial_sums(fact, "pulocationid", "trip_date", "pickup_hour")
    d = dates.select(F.col("date_id").alias("trip_date"), "is_weekend")
    z = zones.select(F.col("location_id").alias("pulocationid"), F.col("zone_name").alias("pickup_zone"), "borough")
    cells = (counts.join(d, "trip_date").join(z, "pulocationid")
             .groupBy("pickup_zone", "borough", "pickup_hour", "is_weekend")
             .agg(F.sum("trips").alias("trip_count")))
    zw = Window.partitionBy("pickup_zone")
    busy = (cells.withColumn("zone_total_trips", F.sum("trip_count").over(zw))
            .where(F.col("zone_total_trips") >= min_zone_trips))
    return busy.select(
        "pickup_zone", "borough", "pickup_hour", "is_weekend",
        F.col("trip_count").cast("bigint"),
        F.col("zone_total_trips").cast("bigint"),
        round_ratio(F.col("trip_count") * 100, F.col("zone_total_trips"), 2).alias("pct_of_zone_trips"),
        (F.col("trip_count") >= F.percentile("trip_count", percentile).over(zw)).alias("is_peak_hour"),
        round_ratio(F.col("trip_count"), F.max("trip_count").over(zw), 3).alias("hour_intensity"),
    ).transform(lambda d: _sorted(d, "pickup_zone", "is_weekend", "pickup_hour"))


# --------------------------------------------------------- reference SQL
# The same marts stated in SQL over the input tables, for tests in DuckDB.


def _sql_share(x: str, digits: int = 2) -> str:
    return q.rr(f"{x} * 100", f"sum({x}) OVER ()", digits)


DAILY_SUMMARY_SQL = q.with_fact(q.DIM_DATE_CTE, f"""daily AS (
  SELECT trip_date, count(*) AS total_trips,
         {q.cents('sum(total_amount)')} AS rev_c,
         {q.mean_cents('total_amount')} AS fare_c,
         {q.mean_cents('trip_distance')} AS dist_c,
         {q.mean_hundredths('trip_duration_min')} AS dur_h,
         {q.cents('sum(tip_amount)')} AS tips_c,
         {q.mean_cents('tip_amount')} AS tip_c,
         count(DISTINCT pulocationid) AS upz, count(DISTINCT dolocationid) AS udz,
         {q.cents('min(total_amount)')} AS min_c, {q.cents('max(total_amount)')} AS max_c
  FROM fact GROUP BY trip_date
), j AS (
  SELECT d.*, x.date, x.day_name, x.day_of_week, x.is_weekend, x.month_name, x.year, x.quarter
  FROM daily d JOIN dim_date x ON d.trip_date = x.date_id
)""") + f"""
SELECT trip_date, date, day_name, day_of_week, is_weekend, month_name, year, quarter,
       CAST(total_trips AS BIGINT) AS total_trips,
       {q.dollars('rev_c')} AS total_revenue, {q.dollars('fare_c')} AS avg_fare,
       {q.dollars('dist_c')} AS avg_distance, {q.dollars('dur_h')} AS avg_duration_min,
       {q.dollars('tips_c')} AS total_tips, {q.dollars('tip_c')} AS avg_tip,
       CAST(upz AS BIGINT) AS unique_pickup_zones, CAST(udz AS BIGINT) AS unique_dropoff_zones,
       {q.dollars('min_c')} AS min_fare, {q.dollars('max_c')} AS max_fare,
       {q.rr('sum(total_trips) OVER w7', 'count(total_trips) OVER w7', 0)} AS trips_7day_avg,
       {q.rr('sum(rev_c) OVER w7', 'count(rev_c) OVER w7 * 100', 2)} AS revenue_7day_avg,
       CAST(lag(total_trips, 1) OVER w AS BIGINT) AS prev_day_trips,
       {q.dollars('lag(rev_c, 1) OVER w')} AS prev_day_revenue,
       {q.rr('(total_trips - lag(total_trips, 1) OVER w) * 100', 'lag(total_trips, 1) OVER w', 1)} AS trips_dod_change_pct,
       CAST(lag(total_trips, 7) OVER w AS BIGINT) AS same_day_last_week_trips,
       {q.rr('(total_trips - lag(total_trips, 7) OVER w) * 100', 'lag(total_trips, 7) OVER w', 1)} AS trips_wow_change_pct,
       {q.rr('rev_c', 'total_trips * 100', 2)} AS revenue_per_trip
FROM j
WINDOW w AS (ORDER BY trip_date), w7 AS (ORDER BY trip_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
ORDER BY trip_date"""

MONTHLY_TRENDS_SQL = q.with_fact(f"""monthly AS (
  SELECT CAST(date_trunc('month', pickup_ts) AS TIMESTAMP) AS month, count(*) AS total_trips,
         {q.cents('sum(total_amount)')} AS rev_c,
         {q.mean_cents('total_amount')} AS fare_c,
         {q.mean_cents('trip_distance')} AS dist_c,
         {q.mean_hundredths('trip_duration_min')} AS dur_h,
         {q.cents('sum(tip_amount)')} AS tips_c,
         {q.mean_cents('tip_amount')} AS tip_c,
         count(DISTINCT trip_date) AS operating_days,
         count(DISTINCT pulocationid) AS upl, count(DISTINCT dolocationid) AS udl
  FROM fact GROUP BY 1
)""") + f"""
SELECT month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num,
       strftime(month, '%Y-%m') AS year_month, strftime(month, '%B') AS month_name,
       CAST(total_trips AS BIGINT) AS total_trips,
       {q.dollars('rev_c')} AS total_revenue, {q.dollars('fare_c')} AS avg_fare,
       {q.dollars('dist_c')} AS avg_distance, {q.dollars('dur_h')} AS avg_duration,
       {q.dollars('tips_c')} AS total_tips, {q.dollars('tip_c')} AS avg_tip,
       {q.rr('total_trips', 'operating_days', 0)} AS avg_daily_trips,
       {q.rr('rev_c', 'operating_days * 100', 2)} AS avg_daily_revenue,
       CAST(upl AS BIGINT) AS unique_pickup_locations, CAST(udl AS BIGINT) AS unique_dropoff_locations,
       CAST(lag(total_trips) OVER w AS BIGINT) AS prev_month_trips,
       {q.dollars('lag(rev_c) OVER w')} AS prev_month_revenue,
       {q.rr('(total_trips - lag(total_trips) OVER w) * 100', 'lag(total_trips) OVER w', 1)} AS trips_mom_change_pct,
       {q.rr('(rev_c - lag(rev_c) OVER w) * 100', 'lag(rev_c) OVER w', 1)} AS revenue_mom_change_pct,
       CAST(sum(total_trips) OVER r AS BIGINT) AS cumulative_trips,
       {q.dollars('sum(rev_c) OVER r')} AS cumulative_revenue
FROM monthly
WINDOW w AS (ORDER BY month ASC NULLS LAST),
       r AS (ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY month ASC NULLS LAST"""

PEAK_HOURS_SQL = q.with_fact(q.DIM_DATE_CTE, f"""cells AS (
  SELECT f.pickup_hour, d.is_weekend, count(*) AS n,
         {q.cents('sum(f.total_amount)')} AS rev_c,
         {q.mean_cents('f.total_amount')} AS fare_c,
         {q.mean_cents('f.trip_distance')} AS dist_c,
         {q.mean_hundredths('f.trip_duration_min')} AS dur_h
  FROM fact f JOIN dim_date d ON f.trip_date = d.date_id
  GROUP BY 1, 2
), hourly AS (
  SELECT pickup_hour, sum(n) AS total_trips,
         sum(CASE WHEN NOT is_weekend THEN n ELSE 0 END) AS weekday_trips,
         sum(CASE WHEN is_weekend THEN n ELSE 0 END) AS weekend_trips,
         max(CASE WHEN NOT is_weekend THEN fare_c END) AS wd_fare_c,
         max(CASE WHEN is_weekend THEN fare_c END) AS we_fare_c,
         sum(fare_c) AS s_fare, count(fare_c) AS c_fare,
         sum(dist_c) AS s_dist, count(dist_c) AS c_dist,
         sum(dur_h) AS s_dur, count(dur_h) AS c_dur,
         sum(rev_c) AS rev_c
  FROM cells GROUP BY 1
)""") + f"""
SELECT pickup_hour,
       CASE WHEN pickup_hour BETWEEN 6 AND 9 THEN 'Morning Rush'
            WHEN pickup_hour BETWEEN 10 AND 16 THEN 'Midday'
            WHEN pickup_hour BETWEEN 17 AND 19 THEN 'Evening Rush'
            WHEN pickup_hour BETWEEN 20 AND 23 THEN 'Night'
            ELSE 'Late Night/Early Morning' END AS time_period,
       CAST(total_trips AS BIGINT) AS total_trips, CAST(weekday_trips AS BIGINT) AS weekday_trips,
       CAST(weekend_trips AS BIGINT) AS weekend_trips,
       {_sql_share('total_trips')} AS pct_of_daily_trips,
       total_trips >= quantile_cont(total_trips, 0.75) OVER () AS is_peak_hour,
       {q.rr('s_fare', 'c_fare * 100', 2)} AS avg_fare,
       {q.dollars('wd_fare_c')} AS weekday_avg_fare, {q.dollars('we_fare_c')} AS weekend_avg_fare,
       {q.dollars('rev_c')} AS total_revenue,
       {_sql_share('rev_c')} AS pct_of_daily_revenue,
       {q.rr('s_dist', 'c_dist * 100', 2)} AS avg_distance,
       {q.rr('s_dur', 'c_dur * 100', 2)} AS avg_duration,
       {q.rr('total_trips', 'max(total_trips) OVER ()', 3)} AS demand_intensity
FROM hourly ORDER BY pickup_hour"""

REVENUE_BY_PAYMENT_SQL = q.with_fact(q.DIM_PAYMENT_CTE, f"""per_code AS (
  SELECT p.payment_desc, p.payment_type, count(*) AS trip_count,
         {q.cents('sum(f.total_amount)')} AS rev_c,
         {q.mean_cents('f.total_amount')} AS fare_c,
         {q.cents('sum(f.tip_amount)')} AS tips_c,
         {q.mean_cents('CASE WHEN p.payment_type = 1 THEN f.tip_amount END')} AS cc_tip_c,
         {q.mean_cents('f.trip_distance')} AS dist_c,
         {q.mean_hundredths('f.trip_duration_min')} AS dur_h
  FROM fact f JOIN dim_payment p ON f.payment_type = p.payment_type
  GROUP BY 1, 2
)""") + f"""
SELECT payment_desc, payment_type, CAST(trip_count AS BIGINT) AS trip_count,
       {_sql_share('trip_count')} AS pct_of_trips,
       CAST(dense_rank() OVER (ORDER BY trip_count DESC) AS INTEGER) AS popularity_rank,
       {q.dollars('rev_c')} AS total_revenue,
       {_sql_share('rev_c')} AS pct_of_revenue,
       {q.dollars('fare_c')} AS avg_fare,
       CASE WHEN payment_type = 1 THEN {q.dollars('tips_c')} ELSE 0.0 END AS total_tips,
       CASE WHEN payment_type = 1 THEN {q.dollars('cc_tip_c')} ELSE 0.0 END AS avg_tip,
       CASE WHEN payment_type = 1 AND fare_c > 0 THEN {q.rr('cc_tip_c * 100', 'fare_c', 2)} ELSE 0.0 END AS tip_pct,
       {q.dollars('dist_c')} AS avg_distance, {q.dollars('dur_h')} AS avg_duration,
       CASE WHEN dist_c > 0 THEN {q.rr('fare_c', 'dist_c', 2)} END AS revenue_per_mile
FROM per_code ORDER BY total_revenue DESC NULLS FIRST, payment_type"""

TOP_ZONES_SQL = q.with_fact(q.DIM_ZONE_CTE, f"""g AS (
  SELECT z.zone_name AS pickup_zone, z.borough, z.service_zone, count(*) AS trip_count,
         {q.cents('sum(f.total_amount)')} AS rev_c,
         {q.mean_cents('f.total_amount')} AS fare_c,
         {q.mean_cents('f.trip_distance')} AS dist_c,
         {q.mean_hundredths('f.trip_duration_min')} AS dur_h,
         {q.mean_cents('f.tip_amount')} AS tip_c,
         count(DISTINCT f.trip_date) AS active_days,
         count(DISTINCT f.dolocationid) AS unique_destinations
  FROM fact f JOIN dim_zone z ON f.pulocationid = z.location_id
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT pickup_zone, borough, service_zone, CAST(trip_count AS BIGINT) AS trip_count,
         {_sql_share('trip_count')} AS pct_of_total_trips,
         {q.dollars('rev_c')} AS total_revenue,
         {_sql_share('rev_c')} AS pct_of_total_revenue,
         {q.dollars('fare_c')} AS avg_fare,
         CAST(row_number() OVER (ORDER BY rev_c DESC NULLS FIRST, pickup_zone, borough, service_zone) AS INTEGER) AS revenue_rank,
         CAST(row_number() OVER (ORDER BY trip_count DESC NULLS FIRST, pickup_zone, borough, service_zone) AS INTEGER) AS volume_rank,
         CAST(row_number() OVER (ORDER BY fare_c DESC NULLS FIRST, pickup_zone, borough, service_zone) AS INTEGER) AS avg_fare_rank,
         {q.dollars('dist_c')} AS avg_distance, {q.dollars('dur_h')} AS avg_duration,
         {q.rr('rev_c', 'active_days * 100', 2)} AS avg_daily_revenue,
         {q.rr('trip_count', 'active_days', 1)} AS avg_daily_trips,
         CAST(unique_destinations AS BIGINT) AS unique_destinations,
         {q.dollars('tip_c')} AS avg_tip,
         {q.rr('tip_c * 100', 'fare_c', 2)} AS tip_pct
  FROM g
)""") + """
SELECT * FROM ranked WHERE revenue_rank <= 20 ORDER BY revenue_rank"""

_ROUTE_CELLS_SQL = f"""cells AS (
  SELECT pulocationid, dolocationid, count(*) AS n,
         {q.cents('sum(total_amount)')} AS s_amt, count(total_amount) AS c_amt,
         sum({q.cents('total_amount')} * {q.cents('total_amount')}) AS s_amt2,
         {q.cents('min(total_amount)')} AS min_amt, {q.cents('max(total_amount)')} AS max_amt,
         {q.cents('sum(trip_distance)')} AS s_dist, count(trip_distance) AS c_dist,
         {q.hugeint('sum(trip_duration_min)')} AS s_dur, count(trip_duration_min) AS c_dur,
         {q.cents('sum(tip_amount)')} AS s_tip, count(tip_amount) AS c_tip,
         {q.cents('sum(CASE WHEN payment_type = 1 THEN tip_amount ELSE 0 END)')} AS s_cctip,
         count(CASE WHEN payment_type = 1 THEN tip_amount ELSE 0 END) AS c_cctip
  FROM fact GROUP BY 1, 2
)"""

TOP_ROUTES_SQL = q.with_fact(q.DIM_ZONE_CTE, _ROUTE_CELLS_SQL, """g AS (
  SELECT pu.zone_name AS pickup_zone, dz.zone_name AS dropoff_zone, pu.borough AS pickup_borough,
         dz.borough AS dropoff_borough, sum(n) AS n, sum(s_amt) AS s_amt, sum(c_amt) AS c_amt,
         sum(s_amt2) AS s_amt2, min(min_amt) AS min_amt, max(max_amt) AS max_amt,
         sum(s_dist) AS s_dist, sum(c_dist) AS c_dist, sum(s_dur) AS s_dur, sum(c_dur) AS c_dur,
         sum(s_tip) AS s_tip, sum(c_tip) AS c_tip
  FROM cells c JOIN dim_zone pu ON c.pulocationid = pu.location_id
               JOIN dim_zone dz ON c.dolocationid = dz.location_id
  GROUP BY 1, 2, 3, 4 HAVING sum(n) >= 10
)""") + f"""
SELECT pickup_zone, dropoff_zone, pickup_borough, dropoff_borough, CAST(n AS BIGINT) AS trip_count,
       {q.dollars(q.rc('s_amt', 'c_amt'))} AS avg_total_amount,
       {q.dollars(q.rc('s_dist', 'c_dist'))} AS avg_distance_miles,
       {q.dollars(q.rc('s_dur * 100', 'c_dur'))} AS avg_duration_min,
       {q.dollars('s_amt')} AS total_revenue,
       {q.dollars(q.rc('s_tip', 'c_tip'))} AS avg_tip,
       CASE WHEN c_amt > 1 THEN {q.dollars('floor(sqrt(CAST(c_amt * s_amt2 - s_amt * s_amt AS DOUBLE) / CAST(c_amt * (c_amt - 1) AS DOUBLE)) + 0.5)')} END AS fare_stddev,
       {q.dollars('min_amt')} AS min_fare, {q.dollars('max_amt')} AS max_fare,
       CASE WHEN pickup_borough <> dropoff_borough THEN 'Inter-Borough' ELSE 'Same-Borough' END AS trip_type,
       {_sql_share('n')} AS pct_of_total_trips,
       {_sql_share('s_amt')} AS pct_of_total_revenue,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS popularity_rank,
       CAST(dense_rank() OVER (ORDER BY s_amt DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM g
ORDER BY trip_count DESC, pickup_zone, dropoff_zone, pickup_borough, dropoff_borough
LIMIT 100"""

AIRPORT_SUMMARY_SQL = q.with_fact(q.DIM_ZONE_CTE, _ROUTE_CELLS_SQL, """labelled AS (
  SELECT c.*,
         CASE WHEN pu.zone_name ILIKE '%airport%' OR dz.zone_name ILIKE '%airport%'
              THEN 'Airport Trip' ELSE 'Non-Airport Trip' END AS trip_type,
         CASE WHEN pu.zone_name ILIKE '%JFK%' OR dz.zone_name ILIKE '%JFK%' THEN 'JFK'
              WHEN pu.zone_name ILIKE '%LaGuardia%' OR dz.zone_name ILIKE '%LaGuardia%' THEN 'LaGuardia'
              WHEN pu.zone_name ILIKE '%Newark%' OR dz.zone_name ILIKE '%Newark%' THEN 'Newark'
              WHEN pu.zone_name ILIKE '%airport%' OR dz.zone_name ILIKE '%airport%' THEN 'Other Airport'
              ELSE 'Non-Airport' END AS airport_name
  FROM cells c JOIN dim_zone pu ON c.pulocationid = pu.location_id
               JOIN dim_zone dz ON c.dolocationid = dz.location_id
), g AS (
  SELECT trip_type, airport_name, sum(n) AS n, sum(s_amt) AS s_amt, sum(c_amt) AS c_amt,
         sum(s_dist) AS s_dist, sum(c_dist) AS c_dist, sum(s_dur) AS s_dur, sum(c_dur) AS c_dur,
         sum(s_tip) AS s_tip, sum(c_tip) AS c_tip, sum(s_cctip) AS s_cctip, sum(c_cctip) AS c_cctip
  FROM labelled GROUP BY 1, 2
)""") + f"""
SELECT trip_type, airport_name, CAST(n AS BIGINT) AS trip_count,
       {q.dollars(q.rc('s_amt', 'c_amt'))} AS avg_fare,
       {q.dollars(q.rc('s_dist', 'c_dist'))} AS avg_distance_miles,
       {q.dollars(q.rc('s_dur * 100', 'c_dur'))} AS avg_duration_min,
       {q.dollars(q.rc('s_tip', 'c_tip'))} AS avg_tip,
       {q.dollars(q.rc('s_cctip', 'c_cctip'))} AS avg_credit_card_tip,
       {q.dollars('s_amt')} AS total_revenue,
       {_sql_share('n')} AS pct_of_all_trips
FROM g ORDER BY trip_type, airport_name"""

FARE_BINS_SQL = q.with_fact(f"""banded AS (
  SELECT *,
         CASE WHEN total_amount < 10 THEN '< $10' WHEN total_amount < 20 THEN '$10-19'
              WHEN total_amount < 30 THEN '$20-29' WHEN total_amount < 40 THEN '$30-39'
              ELSE '$40+' END AS fare_bin,
         CAST(CASE WHEN total_amount < 10 THEN 1 WHEN total_amount < 20 THEN 2
              WHEN total_amount < 30 THEN 3 WHEN total_amount < 40 THEN 4 ELSE 5 END AS INTEGER) AS fare_bin_order
  FROM fact WHERE total_amount >= 0
), g AS (
  SELECT fare_bin, fare_bin_order, count(*) AS trip_count,
         {q.cents('sum(total_amount)')} AS rev_c,
         {q.mean_cents('total_amount')} AS fare_c,
         {q.mean_cents('trip_distance')} AS dist_c,
         {q.mean_hundredths('trip_duration_min')} AS dur_h,
         {q.mean_cents('tip_amount')} AS tip_c,
         round(avg(CASE WHEN trip_distance > 0 THEN CAST(total_amount AS DOUBLE) / CAST(trip_distance AS DOUBLE) END), 2) AS avg_fare_per_mile
  FROM banded GROUP BY 1, 2
)""") + f"""
SELECT fare_bin, fare_bin_order, CAST(trip_count AS BIGINT) AS trip_count,
       {_sql_share('trip_count')} AS pct_of_trips,
       {q.dollars('rev_c')} AS total_revenue,
       {_sql_share('rev_c')} AS pct_of_revenue,
       {q.dollars('fare_c')} AS avg_fare, {q.dollars('dist_c')} AS avg_distance_miles,
       {q.dollars('dur_h')} AS avg_duration_min, {q.dollars('tip_c')} AS avg_tip,
       CAST(avg_fare_per_mile AS DOUBLE) AS avg_fare_per_mile
FROM g ORDER BY fare_bin_order"""

ZONE_HOUR_HEATMAP_SQL = q.with_fact(q.DIM_DATE_CTE, q.DIM_ZONE_CTE, """cells AS (
  SELECT z.zone_name AS pickup_zone, z.borough, f.pickup_hour, d.is_weekend, count(*) AS trip_count
  FROM fact f JOIN dim_zone z ON f.pulocationid = z.location_id
              JOIN dim_date d ON f.trip_date = d.date_id
  GROUP BY 1, 2, 3, 4
), busy AS (
  SELECT *, sum(trip_count) OVER (PARTITION BY pickup_zone) AS zone_total_trips FROM cells
)""") + f"""
SELECT pickup_zone, borough, pickup_hour, is_weekend, CAST(trip_count AS BIGINT) AS trip_count,
       CAST(zone_total_trips AS BIGINT) AS zone_total_trips,
       {q.rr('trip_count * 100', 'zone_total_trips', 2)} AS pct_of_zone_trips,
       trip_count >= quantile_cont(trip_count, 0.9) OVER (PARTITION BY pickup_zone) AS is_peak_hour,
       {q.rr('trip_count', 'max(trip_count) OVER (PARTITION BY pickup_zone)', 3)} AS hour_intensity
FROM busy WHERE zone_total_trips >= 100
ORDER BY pickup_zone, is_weekend, pickup_hour"""
