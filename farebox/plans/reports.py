"""Operational reports over the trip fact and the landed rows.

Unlike the marts, these keep exact decimal sums and unrounded double means
and shares. A double mean is the exact sum of cents divided by the count,
so it is the double nearest the true mean; shares divide exact integers the
same way. Reports grouping by an id keep NULL as a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.exact import WIDE
from farebox.functions.timeparts import month_first_day, parse_trip_time
from farebox.plans import sqltext as q
from farebox.plans.marts import airport_labels, zone_airport_flags

AMT = "total_amount"


def mean_money(col: str) -> Column:
    """Aggregate: mean of a money column as double (exact cents / count)."""
    c = F.col(col)
    return F.try_divide((F.sum(c) * 100).cast(WIDE).cast("double"), (F.count(c) * 100).cast("double"))


def mean_value(col: str) -> Column:
    """Aggregate: mean of an integer column as double."""
    c = F.col(col)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def money_sum(col: str) -> Column:
    """Aggregate: exact sum of a decimal(12,2) column as decimal(22,2)."""
    return F.sum(F.col(col)).cast("decimal(22,2)")


def pct_of(part: Column, whole: Column) -> Column:
    """100 * part / whole as an unrounded double."""
    return F.try_divide((part * 100).cast("double"), whole.cast("double"))


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("pickup_ts").isNotNull()).withColumn("month", month_first_day("pickup_ts"))


# ------------------------------------------------------------- by zone/time


def zone_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Trips and revenue per pickup zone id and month (unknown ids included)."""
    return (_with_month(fact).groupBy("pulocationid", "month")
            .agg(F.count(F.lit(1)).alias("trips"), money_sum(AMT).alias("revenue"),
                 mean_money(AMT).alias("avg_fare"))
            .orderBy("pulocationid", "month"))


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Trip count and mean fare per weekday (0 Sunday) and pickup hour."""
    return (fact.where(F.col("pickup_ts").isNotNull())
            .groupBy("pickup_weekday_num", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"), mean_money(AMT).alias("avg_fare"),
                 mean_value("trip_duration_min").alias("avg_duration_min"))
            .orderBy("pickup_weekday_num", "pickup_hour"))


def _month_mix(fact: DataFrame, key: str) -> DataFrame:
    g = _with_month(fact).groupBy("month", key).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("month"))
    return (g.select("month", key, "trips", pct_of(F.col("trips"), month_total).alias("pct_of_month"))
            .orderBy("month", F.col(key).asc_nulls_last()))


def payment_mix_by_month(fact: DataFrame) -> DataFrame:
    """Share of trips per payment code in each month (0 and NULL included)."""
    return _month_mix(fact, "payment_type")


def passenger_count_mix(fact: DataFrame) -> DataFrame:
    """Trips per passenger count per month."""
    return _month_mix(fact, "passenger_count")


def refund_summary(fact: DataFrame) -> DataFrame:
    """Monthly count and value of negative-total trips by payment code."""
    return (_with_month(fact).where(F.col(AMT) < 0)
            .groupBy("month", "payment_type")
            .agg(F.count(F.lit(1)).alias("refunds"), money_sum(AMT).alias("refunded"))
            .orderBy("month", F.col("payment_type").asc_nulls_last()))


SURCHARGES = [("congestion", "congestion_surcharge"), ("airport", "airport_fee"), ("tolls", "tolls_amount"),
              ("mta", "mta_tax"), ("improvement", "improvement_surcharge")]


def surcharge_totals_monthly(fact: DataFrame) -> DataFrame:
    """Monthly totals of each surcharge and tax, refunds counted as negative."""
    return (_with_month(fact).groupBy("month")
            .agg(F.count(F.lit(1)).alias("trips"), *[money_sum(c).alias(n) for n, c in SURCHARGES])
            .orderBy("month"))


def daily_zone_demand(fact: DataFrame) -> DataFrame:
    """Daily trips and revenue per pickup zone id; zone-days without trips have no row."""
    return (fact.where(F.col("trip_date").isNotNull())
            .groupBy("pulocationid", "trip_date")
            .agg(F.count(F.lit(1)).alias("trips"), money_sum(AMT).alias("revenue"))
            .orderBy(F.col("pulocationid").asc_nulls_last(), "trip_date"))


def route_volume_all_pairs(fact: DataFrame) -> DataFrame:
    """Trip volume for every directed (pickup id, dropoff id) pair, NULL ids included."""
    return (fact.groupBy("pulocationid", "dolocationid")
            .agg(F.count(F.lit(1)).alias("trips"), money_sum(AMT).alias("revenue"),
                 mean_money("trip_distance").alias("avg_distance"))
            .orderBy(F.col("pulocationid").asc_nulls_last(), F.col("dolocationid").asc_nulls_last()))


# ---------------------------------------------------------- by code lists


def revenue_by_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Trips and revenue per vendor code; codes missing from the vendor list get a NULL name."""
    g = fact.groupBy("vendorid").agg(F.count(F.lit(1)).alias("trips"), money_sum(AMT).alias("revenue"),
                                     mean_money(AMT).alias("avg_fare"))
    named = g.join(F.broadcast(vendors.select("vendorid", "vendor_short_name")), "vendorid", "left")
    return named.select("vendorid", "vendor_short_name", "trips", "revenue", "avg_fare",
                        pct_of(F.col("trips"), F.sum("trips").over(Window.partitionBy())).alias("pct_of_trips")) \
                .orderBy(F.col("vendorid").asc_nulls_last())


def revenue_by_ratecode(fact: DataFrame, ratecodes: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per rate code."""
    g = fact.groupBy("ratecodeid").agg(F.count(F.lit(1)).alias("trips"), money_sum(AMT).alias("revenue"),
                                       mean_money(AMT).alias("avg_fare"),
                                       mean_money("trip_distance").alias("avg_distance"))
    named = g.join(F.broadcast(ratecodes), "ratecodeid", "left")
    return named.select("ratecodeid", "ratecode_desc", "trips", "revenue", "avg_fare", "avg_distance") \
                .orderBy(F.col("ratecodeid").asc_nulls_last())


# ------------------------------------------------------------ by zone name


def borough_flow_matrix(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs (ids missing from the lookup drop).

    Trips are first reduced to one row per id pair, so the zone joins run on
    at most (zones)^2 rows.
    """
    pairs = fact.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMT).alias("s"))
    pu = zones.select(F.col("location_id").alias("pulocationid"), F.col("borough").alias("pickup_borough"))
    do = zones.select(F.col("location_id").alias("dolocationid"), F.col("borough").alias("dropoff_borough"))
    g = (pairs.join(pu, "pulocationid").join(do, "dolocationid")
         .groupBy("pickup_borough", "dropoff_borough")
         .agg(F.sum("n").alias("trips"), F.sum("s").cast("decimal(22,2)").alias("revenue")))
    return g.select("pickup_borough", "dropoff_borough", "trips", "revenue",
                    pct_of(F.col("trips"), F.sum("trips").over(Window.partitionBy())).alias("pct_of_trips")) \
            .orderBy("pickup_borough", "dropoff_borough")


def airport_hourly_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Airport trips by airport, pickup hour and direction ('pickup' when the
    pickup zone is the airport, else 'dropoff')."""
    cells = (fact.where(F.col("pickup_hour").isNotNull())
             .groupBy("pulocationid", "dolocationid", "pickup_hour")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(AMT).alias("s"), F.count(AMT).alias("c")))
    flags = zone_airport_flags(zones)

    def role(key: str, prefix: str) -> DataFrame:
        return flags.select(F.col("location_id").alias(key),
                            *[F.col(c).alias(prefix + c) for c in flags.columns if c != "location_id"])

    named = cells.join(role("pulocationid", "pu_"), "pulocationid").join(role("dolocationid", "do_"), "dolocationid")
    _, name = airport_labels()
    airport = named.where(F.col("pu_is_airport") | F.col("do_is_airport"))
    g = (airport.groupBy(name.alias("airport_name"),
                         F.when(F.col("pu_is_airport"), F.lit("pickup")).otherwise(F.lit("dropoff")).alias("direction"),
                         "pickup_hour")
         .agg(F.sum("n").alias("trips"), F.sum("s").alias("s"), F.sum("c").alias("c")))
    return g.select("airport_name", "direction", "pickup_hour", "trips",
                    F.try_divide((F.col("s") * 100).cast(WIDE).cast("double"),
                                 (F.col("c") * 100).cast("double")).alias("avg_fare")) \
            .orderBy("airport_name", "direction", "pickup_hour")


def tip_rate_by_hour(fact: DataFrame) -> DataFrame:
    """Card tipping rate by pickup hour, over card trips with a positive fare."""
    card = fact.where((F.col("payment_type") == 1) & F.col("pickup_hour").isNotNull() & (F.col("fare_amount") > 0))
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    g = card.groupBy("pickup_hour").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.sum(F.when(both, F.col("tip_amount"))).alias("tips"),
        F.sum(F.when(both, F.col("fare_amount"))).alias("fares"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped"))
    return g.select("pickup_hour", "card_trips",
                    F.try_divide((F.col("tips") * 10000).cast(WIDE).cast("double"),
                                 (F.col("fares") * 100).cast(WIDE).cast("double")).alias("tip_rate_pct"),
                    pct_of(F.col("tipped"), F.col("card_trips")).alias("tipped_share_pct")) \
            .orderBy("pickup_hour")


def unknown_zone_ids(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickup and dropoff ids missing from the zone lookup, with trip counts."""
    known = zones.select(F.col("location_id").alias("location_id")).distinct()
    parts = []
    for role, col in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        per_id = (fact.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("location_id"))
                  .agg(F.count(F.lit(1)).alias("trips")))
        parts.append(per_id.join(known, "location_id", "left_anti")
                     .select(F.lit(role).alias("role"), "location_id", "trips"))
    return parts[0].unionByName(parts[1]).orderBy("role", "location_id")


def missing_trip_dates(fact: DataFrame) -> DataFrame:
    """Calendar dates between the first and last trip date with no trips.

    The calendar is generated with ``spark.range`` across tasks, so even a
    span widened by far-off dates is not built inside one row.
    """
    spark: SparkSession = fact.sparkSession
    dates = fact.where(F.col("trip_date").isNotNull()).select("trip_date").distinct()
    bounds = dates.agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "missing_date date")
    days = (bounds["hi"] - bounds["lo"]).days
    lo = bounds["lo"].isoformat()
    calendar = spark.range(0, days + 1).select(F.date_add(F.lit(lo).cast("date"), F.col("id").cast("int")).alias("missing_date"))
    return calendar.join(dates.withColumnRenamed("trip_date", "missing_date"), "missing_date", "left_anti") \
                   .orderBy("missing_date")


FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "airport_fee"]


def fare_total_mismatch(fact: DataFrame) -> DataFrame:
    """Per month: trips whose charged total differs from the sum of its parts.

    Only trips with a total and every part recorded are compared; the
    difference (total minus parts) is summed exactly.
    """
    parts = F.col(FARE_PARTS[0])
    for c in FARE_PARTS[1:]:
        parts = parts + F.col(c)
    complete = F.col(AMT).isNotNull()
    for c in FARE_PARTS:
        complete = complete & F.col(c).isNotNull()
    diff = F.col(AMT) - parts
    g = (_with_month(fact).where(complete).groupBy("month")
         .agg(F.count(F.lit(1)).alias("checked"),
              F.count_if(diff != 0).alias("mismatched"),
              F.sum(F.when(diff != 0, diff)).cast("decimal(22,2)").alias("difference")))
    return g.select("month", "checked", "mismatched", "difference",
                    pct_of(F.col("mismatched"), F.col("checked")).alias("pct_mismatched")).orderBy("month")


def trip_speed_profile(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean speed by pickup hour and pickup borough.

    Only trips with a positive distance and a positive duration count;
    ``avg_speed_mph`` is total miles over total hours of those trips, so long
    trips weigh in proportion. Trips are reduced per (pickup id, hour) before
    the size-checked zone join.
    """
    moving = fact.where((F.col("trip_distance") > 0) & (F.col("trip_duration_min") > 0)
                        & F.col("pickup_hour").isNotNull())
    cells = moving.groupBy("pulocationid", "pickup_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trip_distance").alias("miles"), F.sum("trip_duration_min").alias("mins"))
    pu = zones.select(F.col("location_id").alias("pulocationid"), F.col("borough").alias("pickup_borough"))
    g = (cells.join(pu, "pulocationid")
         .groupBy("pickup_hour", "pickup_borough")
         .agg(F.sum("n").alias("trips"), F.sum("miles").alias("miles"), F.sum("mins").alias("mins")))
    return g.select("pickup_hour", "pickup_borough", "trips",
                    F.try_divide((F.col("miles") * 6000).cast(WIDE).cast("double"),
                                 (F.col("mins") * 100).cast(WIDE).cast("double")).alias("avg_speed_mph")) \
            .orderBy("pickup_hour", "pickup_borough")


# ------------------------------------------------------------ landed rows


def vendor_data_quality(staged: DataFrame) -> DataFrame:
    """Per vendor code: landed yellow rows carrying each kind of defect."""
    pickup = parse_trip_time("tpep_pickup_datetime")
    dropoff = parse_trip_time("tpep_dropoff_datetime")
    flag = F.col("store_and_fwd_flag")
    return (staged.groupBy("vendorid").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("passenger_count").isNull()).alias("missing_meta"),
        F.count_if(pickup.isNull()).alias("bad_pickups"),
        F.count_if(dropoff < pickup).alias("backwards"),
        F.count_if(F.col(AMT) < 0).alias("negative_totals"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"),
        F.count_if(flag.isNotNull() & ~flag.isin("Y", "N")).alias("bad_flag"),
    ).orderBy(F.col("vendorid").asc_nulls_last()))


def file_row_counts(landed: DataFrame) -> DataFrame:
    """Per landed object (every prefix): rows, unreadable pickups, pickup range, negative totals."""
    pickup = parse_trip_time("tpep_pickup_datetime")
    return (landed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pickup.isNull()).alias("bad_pickups"),
        F.min(pickup).alias("min_pickup_ts"),
        F.max(pickup).alias("max_pickup_ts"),
        F.count_if(F.col(AMT) < 0).alias("negative_totals"),
    ).orderBy("source_file"))


# --------------------------------------------------------- reference SQL

_MONTH = "CAST(date_trunc('month', pickup_ts) AS DATE)"


def _mean_money_sql(col: str) -> str:
    return f"CAST({q.cents(f'sum({col})')} AS DOUBLE) / CAST(count({col}) * 100 AS DOUBLE)"


def _pct_sql(part: str, whole: str) -> str:
    return f"CAST(({part}) * 100 AS DOUBLE) / CAST({whole} AS DOUBLE)"


ZONE_MONTHLY_REVENUE_SQL = q.with_fact() + f"""
SELECT pulocationid, {_MONTH} AS month, count(*) AS trips,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, {_mean_money_sql('total_amount')} AS avg_fare
FROM fact WHERE pickup_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = q.with_fact() + f"""
SELECT pickup_weekday_num, pickup_hour, count(*) AS trips, {_mean_money_sql('total_amount')} AS avg_fare,
       CAST(sum(trip_duration_min) AS DOUBLE) / CAST(count(trip_duration_min) AS DOUBLE) AS avg_duration_min
FROM fact WHERE pickup_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""


def _mix_sql(key: str) -> str:
    return q.with_fact() + f"""
SELECT month, {key}, trips, {_pct_sql('trips', 'sum(trips) OVER (PARTITION BY month)')} AS pct_of_month
FROM (SELECT {_MONTH} AS month, {key}, count(*) AS trips FROM fact WHERE pickup_ts IS NOT NULL GROUP BY 1, 2)
ORDER BY month, {key} NULLS LAST"""


PAYMENT_MIX_BY_MONTH_SQL = _mix_sql("payment_type")
PASSENGER_COUNT_MIX_SQL = _mix_sql("passenger_count")

REFUND_SUMMARY_SQL = q.with_fact() + f"""
SELECT {_MONTH} AS month, payment_type, count(*) AS refunds, CAST(sum(total_amount) AS DECIMAL(22,2)) AS refunded
FROM fact WHERE pickup_ts IS NOT NULL AND total_amount < 0 GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST"""

SURCHARGE_TOTALS_MONTHLY_SQL = q.with_fact() + f"""
SELECT {_MONTH} AS month, count(*) AS trips,
       {', '.join(f'CAST(sum({c}) AS DECIMAL(22,2)) AS {n}' for n, c in SURCHARGES)}
FROM fact WHERE pickup_ts IS NOT NULL GROUP BY 1 ORDER BY 1"""

DAILY_ZONE_DEMAND_SQL = q.with_fact() + """
SELECT pulocationid, trip_date, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM fact WHERE trip_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2"""

ROUTE_VOLUME_ALL_PAIRS_SQL = q.with_fact() + f"""
SELECT pulocationid, dolocationid, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       {_mean_money_sql('trip_distance')} AS avg_distance
FROM fact GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST"""

REVENUE_BY_VENDOR_SQL = q.with_fact(q.DIM_VENDOR_CTE) + f"""
SELECT g.vendorid, v.vendor_short_name, g.trips, g.revenue, g.avg_fare,
       {_pct_sql('g.trips', 'sum(g.trips) OVER ()')} AS pct_of_trips
FROM (SELECT vendorid, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
             {_mean_money_sql('total_amount')} AS avg_fare FROM fact GROUP BY 1) g
LEFT JOIN dim_vendor v ON g.vendorid = v.vendorid ORDER BY g.vendorid NULLS LAST"""

REVENUE_BY_RATECODE_SQL = q.with_fact(q.DIM_RATECODE_CTE) + f"""
SELECT g.ratecodeid, r.ratecode_desc, g.trips, g.revenue, g.avg_fare, g.avg_distance
FROM (SELECT ratecodeid, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
             {_mean_money_sql('total_amount')} AS avg_fare, {_mean_money_sql('trip_distance')} AS avg_distance
      FROM fact GROUP BY 1) g
LEFT JOIN dim_ratecode r ON g.ratecodeid = r.ratecodeid ORDER BY g.ratecodeid NULLS LAST"""

BOROUGH_FLOW_MATRIX_SQL = q.with_fact(q.DIM_ZONE_CTE) + f"""
SELECT pickup_borough, dropoff_borough, trips, revenue, {_pct_sql('trips', 'sum(trips) OVER ()')} AS pct_of_trips
FROM (SELECT pu.borough AS pickup_borough, dz.borough AS dropoff_borough, count(*) AS trips,
             CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
      FROM fact f JOIN dim_zone pu ON f.pulocationid = pu.location_id
                  JOIN dim_zone dz ON f.dolocationid = dz.location_id GROUP BY 1, 2)
ORDER BY 1, 2"""

AIRPORT_HOURLY_DEMAND_SQL = q.with_fact(q.DIM_ZONE_CTE) + f"""
SELECT airport_name, direction, pickup_hour, count(*) AS trips, {_mean_money_sql('total_amount')} AS avg_fare
FROM (
  SELECT f.*,
         CASE WHEN pu.zone_name ILIKE '%JFK%' OR dz.zone_name ILIKE '%JFK%' THEN 'JFK'
              WHEN pu.zone_name ILIKE '%LaGuardia%' OR dz.zone_name ILIKE '%LaGuardia%' THEN 'LaGuardia'
              WHEN pu.zone_name ILIKE '%Newark%' OR dz.zone_name ILIKE '%Newark%' THEN 'Newark'
              ELSE 'Other Airport' END AS airport_name,
         CASE WHEN pu.zone_name ILIKE '%airport%' THEN 'pickup' ELSE 'dropoff' END AS direction
  FROM fact f JOIN dim_zone pu ON f.pulocationid = pu.location_id
              JOIN dim_zone dz ON f.dolocationid = dz.location_id
  WHERE (pu.zone_name ILIKE '%airport%' OR dz.zone_name ILIKE '%airport%') AND f.pickup_hour IS NOT NULL
) GROUP BY 1, 2, 3 ORDER BY 1, 2, 3"""

TIP_RATE_BY_HOUR_SQL = q.with_fact() + """
SELECT pickup_hour, count(*) AS card_trips,
       CAST(sum(CASE WHEN tip_amount IS NOT NULL THEN tip_amount END) * 10000 AS DOUBLE)
         / CAST(sum(CASE WHEN tip_amount IS NOT NULL THEN fare_amount END) * 100 AS DOUBLE) AS tip_rate_pct,
       CAST(count(*) FILTER (WHERE tip_amount > 0) * 100 AS DOUBLE) / CAST(count(*) AS DOUBLE) AS tipped_share_pct
FROM fact WHERE payment_type = 1 AND pickup_hour IS NOT NULL AND fare_amount > 0
GROUP BY 1 ORDER BY 1"""

UNKNOWN_ZONE_IDS_SQL = q.with_fact() + """
SELECT role, location_id, trips FROM (
  SELECT 'pickup' AS role, pulocationid AS location_id, count(*) AS trips FROM fact
  WHERE pulocationid IS NOT NULL AND pulocationid NOT IN (SELECT location_id FROM taxi_zones) GROUP BY 2
  UNION ALL
  SELECT 'dropoff' AS role, dolocationid AS location_id, count(*) AS trips FROM fact
  WHERE dolocationid IS NOT NULL AND dolocationid NOT IN (SELECT location_id FROM taxi_zones) GROUP BY 2
) ORDER BY 1, 2"""

MISSING_TRIP_DATES_SQL = q.with_fact() + """
SELECT CAST(d AS DATE) AS missing_date
FROM range((SELECT min(trip_date) FROM fact), (SELECT max(trip_date) FROM fact) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT trip_date FROM fact WHERE trip_date IS NOT NULL)
ORDER BY 1"""

VENDOR_DATA_QUALITY_SQL = "WITH " + q.STAGED_CTE + f"""
SELECT vendorid, count(*) AS row_count,
       count(*) FILTER (WHERE passenger_count IS NULL) AS missing_meta,
       count(*) FILTER (WHERE {q.parse_time('tpep_pickup_datetime')} IS NULL) AS bad_pickups,
       count(*) FILTER (WHERE {q.parse_time('tpep_dropoff_datetime')} < {q.parse_time('tpep_pickup_datetime')}) AS backwards,
       count(*) FILTER (WHERE total_amount < 0) AS negative_totals,
       count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
       count(*) FILTER (WHERE store_and_fwd_flag IS NOT NULL AND store_and_fwd_flag NOT IN ('Y', 'N')) AS bad_flag
FROM staged GROUP BY 1 ORDER BY 1 NULLS LAST"""

FILE_ROW_COUNTS_SQL = f"""
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE {q.parse_time('tpep_pickup_datetime')} IS NULL) AS bad_pickups,
       min({q.parse_time('tpep_pickup_datetime')}) AS min_pickup_ts,
       max({q.parse_time('tpep_pickup_datetime')}) AS max_pickup_ts,
       count(*) FILTER (WHERE total_amount < 0) AS negative_totals
FROM landed_trips GROUP BY 1 ORDER BY 1"""

FARE_TOTAL_MISMATCH_SQL = q.with_fact() + f"""
SELECT month, checked, mismatched, difference, {_pct_sql('mismatched', 'checked')} AS pct_mismatched
FROM (SELECT {_MONTH} AS month, count(*) AS checked,
             count(*) FILTER (WHERE total_amount <> ({' + '.join(FARE_PARTS)})) AS mismatched,
             CAST(sum(CASE WHEN total_amount <> ({' + '.join(FARE_PARTS)})
                      THEN total_amount - ({' + '.join(FARE_PARTS)}) END) AS DECIMAL(22,2)) AS difference
      FROM fact WHERE pickup_ts IS NOT NULL AND total_amount IS NOT NULL
        AND {' AND '.join(f'{c} IS NOT NULL' for c in FARE_PARTS)}
      GROUP BY 1)
ORDER BY month"""

TRIP_SPEED_PROFILE_SQL = q.with_fact(q.DIM_ZONE_CTE) + """
SELECT pickup_hour, pickup_borough, count(*) AS trips,
       CAST(CAST(sum(trip_distance) * 6000 AS HUGEINT) AS DOUBLE)
         / CAST(CAST(sum(trip_duration_min) * 100 AS HUGEINT) AS DOUBLE) AS avg_speed_mph
FROM (SELECT f.*, z.borough AS pickup_borough FROM fact f JOIN dim_zone z ON f.pulocationid = z.location_id
      WHERE f.trip_distance > 0 AND f.trip_duration_min > 0 AND f.pickup_hour IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2"""
