"""Shared text for the reference SQL that tests run in DuckDB.

Each model module keeps, beside its DataFrame code, a SQL statement stating
the same result over the input tables registered as views
(``landed_trips``, ``taxi_zones``, ...). The statements reuse the common
table expressions below for staging, the fact and the dimensions, and the
same exact rounding rule as ``farebox.functions.exact``.
"""

from __future__ import annotations

from farebox.plans.codes import PAYMENT_CODES, RATE_CODES, VENDORS
from farebox.schemas import RAW_COLUMNS


def hugeint(expr: str) -> str:
    return f"CAST({expr} AS HUGEINT)"


def cents(expr: str) -> str:
    """A money expression (or sum) as whole cents."""
    return hugeint(f"({expr}) * 100")


def rc(num: str, den: str) -> str:
    """num / den rounded half away from zero to a whole number, NULL when den is 0."""
    n, d = hugeint(num), hugeint(den)
    return (f"(CASE WHEN {d} <> 0 THEN (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
            f" * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def rr(num: str, den: str, digits: int = 2) -> str:
    """num / den rounded half away from zero to ``digits`` places, as DOUBLE."""
    return f"(CAST({rc(f'({hugeint(num)}) * {10 ** digits}', den)} AS DOUBLE) / {float(10 ** digits)})"


def dollars(cents_expr: str) -> str:
    return f"(CAST({cents_expr} AS DOUBLE) / 100.0)"


def mean_cents(col: str) -> str:
    """Aggregate: mean of a money column in whole cents."""
    return rc(cents(f"sum({col})"), f"count({col})")


def mean_hundredths(col: str) -> str:
    return rc(f"{hugeint(f'sum({col})')} * 100", f"count({col})")


TRIP_TIME_REGEX = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"


def parse_time(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{TRIP_TIME_REGEX}') "
            f"THEN try_strptime(replace({col}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")


_RAW = ", ".join(RAW_COLUMNS)
_FACT_RAW = ", ".join([
    "vendorid", "passenger_count", "trip_distance", "store_and_fwd_flag", "ratecodeid",
    "payment_type", "pulocationid", "dolocationid", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee", "total_amount",
    "tpep_pickup_datetime", "tpep_dropoff_datetime",
])

# Staging, parsed trips (the fact without ids) and the dimensions.
STAGED_CTE = f"""staged AS (
  SELECT {_RAW} FROM landed_trips WHERE starts_with(source_file, 'yellow_')
)"""

FACT_CTE = STAGED_CTE + f""",
parsed AS (
  SELECT *, {parse_time('tpep_pickup_datetime')} AS pickup_ts,
            {parse_time('tpep_dropoff_datetime')} AS dropoff_ts
  FROM staged WHERE tpep_pickup_datetime IS NOT NULL
),
fact AS (
  SELECT CAST(pickup_ts AS DATE) AS trip_date, pickup_ts, dropoff_ts,
         CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour,
         CAST(dayofweek(pickup_ts) AS INTEGER) AS pickup_weekday_num,
         CAST(date_diff('day', CAST(pickup_ts AS DATE), CAST(dropoff_ts AS DATE)) * 1440
              + (hour(dropoff_ts) - hour(pickup_ts)) * 60
              + (minute(dropoff_ts) - minute(pickup_ts)) AS BIGINT) AS trip_duration_min,
         {_FACT_RAW}
  FROM parsed
)"""

DIM_DATE_CTE = """dim_date AS (
  SELECT DISTINCT trip_date AS date_id, trip_date AS date,
         CAST(dayofweek(trip_date) AS INTEGER) AS day_of_week,
         strftime(trip_date, '%a') AS day_name,
         CAST(day(trip_date) AS INTEGER) AS day_of_month,
         CAST(dayofyear(trip_date) AS INTEGER) AS day_of_year,
         CAST(weekofyear(trip_date) AS INTEGER) AS week_of_year,
         coalesce(dayofweek(trip_date) IN (0, 6), false) AS is_weekend,
         CAST(month(trip_date) AS INTEGER) AS month_num,
         strftime(trip_date, '%b') AS month_name,
         CAST(quarter(trip_date) AS INTEGER) AS quarter,
         CAST(year(trip_date) AS INTEGER) AS year
  FROM fact
)"""

DIM_ZONE_CTE = """dim_zone AS (
  SELECT CAST(location_id AS INTEGER) AS location_id, borough, zone AS zone_name, service_zone FROM taxi_zones
)"""


def _values(rows, names) -> str:
    def lit(v):
        return str(v) if isinstance(v, int) else "'" + str(v).replace("'", "''") + "'"
    body = ", ".join("(" + ", ".join(lit(v) for v in r) + ")" for r in rows)
    return f"SELECT * FROM (VALUES {body}) AS t({', '.join(names)})"


DIM_PAYMENT_CTE = f"dim_payment AS ({_values(PAYMENT_CODES, ['payment_type', 'payment_desc'])})"
DIM_RATECODE_CTE = f"dim_ratecode AS ({_values(RATE_CODES, ['ratecodeid', 'ratecode_desc'])})"
DIM_VENDOR_CTE = f"dim_vendor AS ({_values(VENDORS, ['vendorid', 'vendor_short_name', 'vendor_full_name'])})"

ALL_DIMS = ",\n".join([DIM_DATE_CTE, DIM_ZONE_CTE, DIM_PAYMENT_CTE, DIM_RATECODE_CTE, DIM_VENDOR_CTE])


def with_fact(*ctes: str) -> str:
    """``WITH`` clause holding the fact and any further CTEs."""
    return "WITH " + ",\n".join((FACT_CTE,) + ctes)
