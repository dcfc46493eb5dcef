"""Zone lookup maintenance: merging corrections and showing what they change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.plans import sqltext as q
from farebox.schemas import TRIP_ORDER

LABELS = ["borough", "zone", "service_zone"]


def latest_updates(batch: DataFrame, key: str = "location_id") -> DataFrame:
    """One correction per key: the latest ``updated_at``; ties go to the row
    greatest by (zone, borough, service_zone) with NULL lowest.

    A max over a struct is an ordinary aggregate that combines map-side, so
    a key with very many corrections is still reduced in parallel.
    """
    best = F.max(F.struct("updated_at", "zone", "borough", "service_zone")).alias("b")
    return batch.groupBy(key).agg(best).select(
        key, F.col("b.borough").alias("borough"), F.col("b.zone").alias("zone"),
        F.col("b.service_zone").alias("service_zone"))


def upsert_by_key(target: DataFrame | None, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the rest.

    Without a target, as on a first run, the batch becomes it.

    Written as an anti-join plus a union so it runs on plain files; the
    result must be written to a new location, never over ``target``.
    """
    if target is None:
        return batch
    keys = batch.select(key).distinct()
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def upsert_zone_updates(zones: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The zone lookup with corrections merged by ``location_id``.

    Running the merge again with the same corrections changes nothing.
    """
    target = None if zones is None else zones.select("location_id", *LABELS)
    return upsert_by_key(target, latest_updates(updates), "location_id")


def zone_update_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids the merge adds or whose labels it changes (NULL differs from a value)."""
    b = before.select("location_id", *[F.col(c).alias(f"old_{c}") for c in LABELS]) \
              .withColumn("__had", F.lit(True))
    a = after.select("location_id", *[F.col(c).alias(f"new_{c}") for c in LABELS])
    j = a.join(b, "location_id", "left")
    same = None
    for c in LABELS:
        eq = F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}"))
        same = eq if same is None else same & eq
    change = F.when(F.col("__had").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select("location_id", "change", "old_borough", "new_borough", "old_zone", "new_zone",
                    "old_service_zone", "new_service_zone")
            .orderBy("location_id"))


def utc_wall_clock(instant: Column) -> Column:
    """The UTC date and time of an instant as ``timestamp_ntz``, whatever the session's time zone."""
    seconds = (F.unix_micros(instant) / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def zone_versions(zones: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state of the lookup's rows: location_id, the labels, and the period ``valid_from`` to ``valid_to``.

    The lookup's own rows are valid from the beginning (NULL); each correction starts
    a new version, which lasts until the next one or for good (NULL). Of corrections at
    the same time the one that the merge prefers counts."""
    stamped = updates.withColumn("valid_from", utc_wall_clock(F.col("updated_at")))
    corrected = stamped.groupBy("location_id", "valid_from").agg(
        F.max(F.struct("zone", "borough", "service_zone")).alias("b")).select("location_id", *[f"b.{c}" for c in LABELS], "valid_from")
    first = zones.select("location_id", *LABELS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    in_time = Window.partitionBy("location_id").orderBy(F.col("valid_from").asc_nulls_first())
    return first.unionByName(corrected).withColumn("valid_to", F.lead("valid_from").over(in_time))


def trip_zones_as_of(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Every trip's pickup and dropoff labels as they were valid at its pickup; NULL where no version was."""
    out = fact.select("trip_id", "pickup_ts", "pulocationid", "dolocationid")
    for role, key in (("pickup", "pulocationid"), ("dropoff", "dolocationid")):
        v = versions.select(*[F.col(c).alias(f"{role}_{c}") for c in (*LABELS, "location_id", "valid_from", "valid_to")])
        valid = ((F.col(key) == F.col(f"{role}_location_id"))
                 & (F.col(f"{role}_valid_from").isNull() | (F.col("pickup_ts") >= F.col(f"{role}_valid_from")))
                 & (F.col(f"{role}_valid_to").isNull() | (F.col("pickup_ts") < F.col(f"{role}_valid_to"))))
        out = out.join(v, valid & F.col("pickup_ts").isNotNull(), "left")
    return out.select("trip_id", *[f"{role}_{c}" for role in ("pickup", "dropoff") for c in LABELS])


# --------------------------------------------------------- reference SQL

TRIP_ZONES_AS_OF_SQL = q.with_fact("""t AS (
  SELECT row_number() OVER (ORDER BY """ + ", ".join(f"{c} NULLS LAST" for c in TRIP_ORDER) + """) AS trip_id, * FROM fact
), v AS (
  SELECT location_id, borough, zone, service_zone, updated_at AT TIME ZONE 'UTC' AS since FROM zone_updates
  UNION ALL SELECT location_id, borough, zone, service_zone, TIMESTAMP '0001-01-01' FROM taxi_zones
), p AS (
  SELECT t.trip_id, v.*, row_number() OVER (PARTITION BY t.trip_id ORDER BY since DESC, zone DESC NULLS LAST,
         borough DESC NULLS LAST, service_zone DESC NULLS LAST) AS rn
  FROM t JOIN v ON v.location_id = t.pulocationid AND v.since <= t.pickup_ts
), d AS (
  SELECT t.trip_id, v.*, row_number() OVER (PARTITION BY t.trip_id ORDER BY since DESC, zone DESC NULLS LAST,
         borough DESC NULLS LAST, service_zone DESC NULLS LAST) AS rn
  FROM t JOIN v ON v.location_id = t.dolocationid AND v.since <= t.pickup_ts
)""") + """
SELECT t.trip_id, p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.borough AS dropoff_borough, d.zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM t LEFT JOIN p ON p.trip_id = t.trip_id AND p.rn = 1 LEFT JOIN d ON d.trip_id = t.trip_id AND d.rn = 1"""

UPSERT_ZONE_UPDATES_SQL = """
WITH latest AS (
  SELECT location_id, borough, zone, service_zone FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id
              ORDER BY updated_at DESC, zone DESC NULLS LAST, borough DESC NULLS LAST,
                       service_zone DESC NULLS LAST) AS rn
    FROM zone_updates) WHERE rn = 1
)
SELECT location_id, borough, zone, service_zone FROM taxi_zones
WHERE location_id NOT IN (SELECT location_id FROM latest)
UNION ALL
SELECT location_id, borough, zone, service_zone FROM latest
ORDER BY location_id"""

ZONE_UPDATE_DIFF_SQL = f"""
WITH after AS ({UPSERT_ZONE_UPDATES_SQL.replace('ORDER BY location_id', '')})
SELECT a.location_id, CASE WHEN t.location_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       t.borough AS old_borough, a.borough AS new_borough, t.zone AS old_zone, a.zone AS new_zone,
       t.service_zone AS old_service_zone, a.service_zone AS new_service_zone
FROM after a LEFT JOIN taxi_zones t ON a.location_id = t.location_id
WHERE t.location_id IS NULL OR a.borough IS DISTINCT FROM t.borough OR a.zone IS DISTINCT FROM t.zone
   OR a.service_zone IS DISTINCT FROM t.service_zone
ORDER BY a.location_id"""
