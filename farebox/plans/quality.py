"""Declarative data checks on the dimensions, the fact and the marts.

Every check counts offending rows (for ``unique``, repeated values) and
passes at zero. Row-level rules of one table (not-null, accepted values,
range expressions) are evaluated together in a single aggregate over that
table; unique and relationship rules aggregate the key first, so only
distinct keys meet the dimension. NULL passes every rule but not-null.

The rule set repairs three defects of the declared suite: rules naming the
rate-code dimension by another name bind to ``build_dim_ratecode``, the
daily mart's weekday-name rule checks ``day_name``, and range expressions
missing their left operand are read as inclusive ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.labels import AIRPORT_NAME_LABELS, AIRPORT_TRIP, INTER_BOROUGH, NON_AIRPORT_TRIP, \
    SAME_BOROUGH, TIME_PERIOD_LABELS
from farebox.plans import sqltext as q

FACT = "build_fact_full"
DIM_DATE = "build_dim_date"
DIM_ZONE = "build_dim_zone"
DIM_PAYMENT = "build_dim_payment"
DIM_RATECODE = "build_dim_ratecode"
DIM_VENDOR = "build_dim_vendor"


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    check: str                          # not_null | accepted | expression | unique | relationship
    values: tuple = ()                  # accepted values
    lo: float | None = None             # inclusive range for expressions
    hi: float | None = None
    parent: tuple[str, str] | None = None   # (table, key) for relationships

    def failing(self) -> Column:
        """Condition true on an offending row (NULL counts only for not-null)."""
        c = F.col(self.column)
        if self.check == "not_null":
            return c.isNull()
        if self.check == "accepted":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.check == "expression":
            ok = F.lit(True)
            if self.lo is not None:
                ok = ok & (c >= F.lit(self.lo))
            if self.hi is not None:
                ok = ok & (c <= F.lit(self.hi))
            return c.isNotNull() & ~ok
        raise ValueError(f"not a row rule: {self.check}")


def _nn(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "not_null") for c in cols]


def _ge0(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, c, "expression", lo=0) for c in cols]


BOOLS = (True, False)

FACT_NOT_NULL = ["trip_id", "trip_date", "vendorid", "ratecodeid", "payment_type", "pulocationid",
                 "dolocationid", "pickup_ts", "dropoff_ts", "loaded_at"]
FACT_ACCEPTED = [Rule(FACT, "pickup_weekday_num", "accepted", values=tuple(range(7))),
                 Rule(FACT, "store_and_fwd_flag", "accepted", values=("Y", "N"))]
FACT_RELATIONSHIPS = [
    Rule(FACT, "trip_date", "relationship", parent=(DIM_DATE, "date_id")),
    Rule(FACT, "vendorid", "relationship", parent=(DIM_VENDOR, "vendorid")),
    Rule(FACT, "ratecodeid", "relationship", parent=(DIM_RATECODE, "ratecodeid")),
    Rule(FACT, "payment_type", "relationship", parent=(DIM_PAYMENT, "payment_type")),
    Rule(FACT, "pulocationid", "relationship", parent=(DIM_ZONE, "location_id")),
    Rule(FACT, "dolocationid", "relationship", parent=(DIM_ZONE, "location_id")),
]
FACT_EXPRESSIONS = [Rule(FACT, "pickup_hour", "expression", lo=0, hi=23)] + _ge0(
    FACT, "trip_duration_min", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee",
    "total_amount")

FACT_RULES = ([Rule(FACT, "trip_id", "unique")] + _nn(FACT, *FACT_NOT_NULL) + FACT_ACCEPTED
              + FACT_RELATIONSHIPS + FACT_EXPRESSIONS)

DIMENSION_ROW_RULES = (
    _nn(DIM_DATE, "date_id", "date", "day_name", "day_of_month", "day_of_year", "week_of_year",
        "month_name", "year")
    + [Rule(DIM_DATE, "day_of_week", "accepted", values=tuple(range(7))),
       Rule(DIM_DATE, "is_weekend", "accepted", values=BOOLS),
       Rule(DIM_DATE, "month_num", "accepted", values=tuple(range(1, 13))),
       Rule(DIM_DATE, "quarter", "accepted", values=(1, 2, 3, 4))]
    + _nn(DIM_ZONE, "location_id", "borough", "zone_name", "service_zone")
    + _nn(DIM_PAYMENT, "payment_type", "payment_desc")
    + _nn(DIM_RATECODE, "ratecodeid", "ratecode_desc")
    + _nn(DIM_VENDOR, "vendorid", "vendor_short_name", "vendor_full_name")
)

UNIQUE_RULES = [
    Rule(DIM_DATE, "date_id", "unique"), Rule(DIM_DATE, "date", "unique"),
    Rule(DIM_ZONE, "location_id", "unique"), Rule(DIM_PAYMENT, "payment_type", "unique"),
    Rule(DIM_RATECODE, "ratecodeid", "unique"), Rule(DIM_VENDOR, "vendorid", "unique"),
    Rule(FACT, "trip_id", "unique"), Rule("mart_daily_summary", "trip_date", "unique"),
]

D, MO, PH, PAY, TZ, TR, AIR, FB, HM = ("mart_daily_summary", "mart_monthly_trends", "mart_peak_hours",
                                       "mart_revenue_by_payment", "mart_top_zones", "mart_top_routes",
                                       "mart_airport_summary", "mart_fare_bins", "mart_zone_hour_heatmap")

MART_COLUMN_RULES = (
    _nn(D, "trip_date", "date", "day_name", "month_name", "year")
    + [Rule(D, "day_of_week", "accepted", values=tuple(range(7))),
       Rule(D, "is_weekend", "accepted", values=BOOLS),
       Rule(D, "quarter", "accepted", values=(1, 2, 3, 4))]
    + _nn(MO, "month", "year") + [Rule(MO, "month_num", "accepted", values=tuple(range(1, 13)))]
    + _nn(PH, "pickup_hour")
    + [Rule(PH, "time_period", "accepted", values=tuple(TIME_PERIOD_LABELS)),
       Rule(PH, "is_peak_hour", "accepted", values=BOOLS)]
    + _nn(PAY, "payment_desc", "payment_type")
    + _nn(TZ, "pickup_zone", "borough", "service_zone")
    + _nn(TR, "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")
    + [Rule(TR, "trip_type", "accepted", values=(INTER_BOROUGH, SAME_BOROUGH)),
       Rule(AIR, "trip_type", "accepted", values=(AIRPORT_TRIP, NON_AIRPORT_TRIP)),
       Rule(AIR, "airport_name", "accepted", values=tuple(AIRPORT_NAME_LABELS))]
    + _nn(FB, "fare_bin") + [Rule(FB, "fare_bin_order", "accepted", values=(1, 2, 3, 4, 5))]
    + _nn(HM, "pickup_zone", "borough")
    + [Rule(HM, "is_weekend", "accepted", values=BOOLS), Rule(HM, "is_peak_hour", "accepted", values=BOOLS)]
)

MART_RANGE_RULES = (
    _ge0(D, "total_trips", "total_revenue", "avg_fare", "avg_distance", "avg_duration_min")
    + [Rule(PH, "pickup_hour", "expression", lo=0, hi=23),
       Rule(PH, "demand_intensity", "expression", lo=0, hi=1)]
    + _ge0(PAY, "trip_count", "total_revenue")
    + [Rule(PAY, "pct_of_trips", "expression", lo=0, hi=100),
       Rule(PAY, "pct_of_revenue", "expression", lo=0, hi=100),
       Rule(TZ, "revenue_rank", "expression", lo=1, hi=20),
       Rule(TR, "trip_count", "expression", lo=10),
       Rule(HM, "pickup_hour", "expression", lo=0, hi=23),
       Rule(HM, "trip_count", "expression", lo=10),
       Rule(HM, "hour_intensity", "expression", lo=0, hi=1)]
)

ALL_RULES = (FACT_RULES
             + [r for r in UNIQUE_RULES if r.table != FACT]
             + DIMENSION_ROW_RULES + MART_COLUMN_RULES + MART_RANGE_RULES)


# ----------------------------------------------------------- evaluation


def _row_rule_counts(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All row-level rules of one table in a single aggregate, one row per rule."""
    agg = df.agg(*[F.count_if(r.failing()).alias(f"f{i}") for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                        F.lit(r.check).alias("check"), F.col(f"f{i}").cast("bigint").alias("failures"))
               for i, r in enumerate(rules)]
    return agg.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _unique_count(df: DataFrame, rule: Rule) -> DataFrame:
    c = F.col(rule.column)
    repeated = (df.where(c.isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check"), "failures")


def _relationship_count(df: DataFrame, parent: DataFrame, rule: Rule) -> DataFrame:
    c = F.col(rule.column)
    keys = parent.select(F.col(rule.parent[1]).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    per_value = df.where(c.isNotNull()).groupBy(c.alias("__key")).agg(F.count(F.lit(1)).alias("n"))
    orphans = per_value.join(keys, "__key", "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(rule.table).alias("table_name"), F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check"), "failures")


def evaluate(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Failure count per rule as (table_name, column_name, check, failures, passed).

    Every rule is evaluated; a failing rule never stops the others.
    """
    parts: list[DataFrame] = []
    order: list[tuple[str, str, str]] = []
    row_rules: dict[str, list[Rule]] = {}
    for r in rules:
        order.append((r.table, r.column, r.check))
        if r.check in ("not_null", "accepted", "expression"):
            row_rules.setdefault(r.table, []).append(r)
        elif r.check == "unique":
            parts.append(_unique_count(tables[r.table], r))
        elif r.check == "relationship":
            parts.append(_relationship_count(tables[r.table], tables[r.parent[0]], r))
    for table, table_rules in row_rules.items():
        parts.append(_row_rule_counts(tables[table], table_rules))
    report = reduce(DataFrame.unionByName, parts)
    spark = report.sparkSession
    positions = spark.createDataFrame(
        [(t, c, k, i) for i, (t, c, k) in enumerate(order)],
        "table_name string, column_name string, check string, position int")
    return (report.join(F.broadcast(positions), ["table_name", "column_name", "check"])
            .orderBy("position")
            .select("table_name", "column_name", "check", "failures",
                    (F.col("failures") == 0).alias("passed")))


def per_column(report: DataFrame, with_table: bool = False, with_check: bool = False) -> DataFrame:
    cols = (["table_name"] if with_table else []) + ["column_name"] + (["check"] if with_check else [])
    return report.select(*cols, "failures", "passed")


def per_table(report: DataFrame) -> DataFrame:
    """(table_name, rules, failed_rules) of every table with rules."""
    return report.groupBy("table_name").agg(F.count("*").alias("rules"), F.count_if(F.col("failures") > 0).alias("failed_rules"))


def suite_passed(report: DataFrame) -> bool:
    """True only when every rule of the report passed; the report has a row for each rule or for each table."""
    failed = ~F.col("passed") if "passed" in report.columns else F.col("failed_rules") > 0
    return report.where(failed).isEmpty()


# ------------------------------------------------------------ quarantine

QUARANTINE_NOT_NULL = [c for c in FACT_NOT_NULL if c != "loaded_at"]


def quarantine_reasons(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with ``reasons``: the sorted names of the checks it fails.

    Names are ``not_null:``, ``accepted:``, ``relationship:`` or ``range:``
    followed by the column. Dimension membership is found with left joins
    against the dimension keys, in one pass.
    """
    flagged = fact
    member_cols = {}
    for i, r in enumerate(FACT_RELATIONSHIPS):
        parent_table, key = r.parent
        keys = (dims[parent_table].select(F.col(key).alias(r.column)).where(F.col(r.column).isNotNull())
                .distinct().withColumn(f"__in{i}", F.lit(True)))
        flagged = flagged.join(keys, r.column, "left")
        member_cols[r.column] = f"__in{i}"
    reasons = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in QUARANTINE_NOT_NULL]
    reasons += [F.when(r.failing(), F.lit(f"accepted:{r.column}")) for r in FACT_ACCEPTED]
    reasons += [F.when(F.col(r.column).isNotNull() & F.col(member_cols[r.column]).isNull(),
                       F.lit(f"relationship:{r.column}")) for r in FACT_RELATIONSHIPS]
    reasons += [F.when(r.failing(), F.lit(f"range:{r.column}")) for r in FACT_EXPRESSIONS]
    return flagged.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))) \
                  .drop(*member_cols.values())


def split_quarantine(fact: DataFrame, dims: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reasons); together they equal the fact."""
    flagged = quarantine_reasons(fact, dims)
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = flagged.where(F.size("reasons") > 0)
    return clean, quarantined


# --------------------------------------------------------- reference SQL

_TRIP_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in [
    "pickup_ts", "vendorid", "pulocationid", "dolocationid", "passenger_count", "tpep_pickup_datetime",
    "tpep_dropoff_datetime", "trip_distance", "ratecodeid", "store_and_fwd_flag", "payment_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
    "total_amount", "congestion_surcharge", "airport_fee"])

FACT_WITH_IDS_CTE = f"""fact_ids AS (
  SELECT row_number() OVER (ORDER BY {_TRIP_ORDER_SQL}) AS trip_id, *, now() AS loaded_at FROM fact
)"""

_DIM_TABLES_SQL = {DIM_DATE: "dim_date", DIM_ZONE: "dim_zone", DIM_PAYMENT: "dim_payment",
                   DIM_RATECODE: "dim_ratecode", DIM_VENDOR: "dim_vendor"}


def _sql_failing(rule: Rule) -> str:
    c = rule.column
    if rule.check == "not_null":
        return f"{c} IS NULL"
    if rule.check == "accepted":
        vals = ", ".join(repr(v) if isinstance(v, str) else str(v).lower() if isinstance(v, bool) else str(v)
                         for v in rule.values)
        return f"{c} IS NOT NULL AND {c} NOT IN ({vals})"
    if rule.check == "expression":
        parts = []
        if rule.lo is not None:
            parts.append(f"{c} >= {rule.lo}")
        if rule.hi is not None:
            parts.append(f"{c} <= {rule.hi}")
        return f"{c} IS NOT NULL AND NOT ({' AND '.join(parts)})"
    if rule.check == "relationship":
        table, key = rule.parent
        return f"{c} IS NOT NULL AND {c} NOT IN (SELECT {key} FROM {_DIM_TABLES_SQL[table]} WHERE {key} IS NOT NULL)"
    raise ValueError(rule.check)


def _fact_rules_sql(rules: list[Rule]) -> str:
    selects = [f"SELECT {i} AS pos, '{r.column}' AS column_name, "
               f"CAST(count(*) FILTER (WHERE {_sql_failing(r)}) AS BIGINT) AS failures FROM fact_ids"
               for i, r in enumerate(rules)]
    return (q.with_fact(q.ALL_DIMS, FACT_WITH_IDS_CTE) + "\nSELECT column_name, failures, failures = 0 AS passed FROM ("
            + "\nUNION ALL ".join(selects) + ") ORDER BY pos")


CHECK_NOT_NULL_SQL = _fact_rules_sql([r for r in FACT_RULES if r.check == "not_null"])
CHECK_ACCEPTED_VALUES_SQL = _fact_rules_sql(FACT_ACCEPTED)
CHECK_EXPRESSIONS_SQL = _fact_rules_sql(FACT_EXPRESSIONS)
CHECK_RELATIONSHIPS_SQL = _fact_rules_sql(FACT_RELATIONSHIPS)

_QUARANTINE_REASONS_SQL = ", ".join(
    [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in QUARANTINE_NOT_NULL]
    + [f"CASE WHEN {_sql_failing(r)} THEN 'accepted:{r.column}' END" for r in FACT_ACCEPTED]
    + [f"CASE WHEN {_sql_failing(r)} THEN 'relationship:{r.column}' END" for r in FACT_RELATIONSHIPS]
    + [f"CASE WHEN {_sql_failing(r)} THEN 'range:{r.column}' END" for r in FACT_EXPRESSIONS])

QUARANTINE_INVALID_TRIPS_SQL = q.with_fact(q.ALL_DIMS, FACT_WITH_IDS_CTE) + f"""
SELECT trip_id, reasons FROM (
  SELECT trip_id, list_sort(list_distinct(list_filter([{_QUARANTINE_REASONS_SQL}], lambda x: x IS NOT NULL))) AS reasons
  FROM fact_ids
) WHERE len(reasons) > 0 ORDER BY trip_id"""
