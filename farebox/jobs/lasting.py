"""The star schema under lasting names, and corrections to it after wrong or late deliveries.

A target folder holds the raw table, the analytics tables and the partial
aggregates that the marts are built from, each replaced whole or not at all
(``farebox.session.LastingTables``). Running a job again on the same target
continues from what is stored there.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.timeparts import month_first_day
from farebox.jobs.incremental import replay_loads_in_landing_order
from farebox.jobs.models import build_fact_full, landed, write_fact
from farebox.jobs.pipeline import (
    SUM_KEYS, build_tables, fact_layouts, fact_sums, row_counts, write_all, write_dimensions, write_marts,
)
from farebox.operators.ids import temporary_copies
from farebox.plans import corrections, marts, quality, refunds, star, zones
from farebox.schemas import FACT_COLUMNS, RAW_WITH_SOURCE_SCHEMA
from farebox.session import LastingTables, read_table, scratch_path
from farebox.sources.landed import bind_raw_columns, yellow_rows

FACT = "build_fact_full"
WITHDRAWN = "withdrawn_files"
#: Trips that one file of a compacted month should hold.
FILE_TRIPS = 500_000


@dataclass
class Target:
    """The stored tables of one target folder."""

    ingest: LastingTables
    analytics: LastingTables
    sums: LastingTables

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Target:
        """The tables in ``folder``, or in a new one."""
        root = (folder or scratch_path(spark, "target")).rstrip("/")
        return cls(*[LastingTables(spark, f"{root}/{part}") for part in ("ingest", "analytics", "sums")])

    def raw(self) -> DataFrame:
        return self.ingest.read("raw", RAW_WITH_SOURCE_SCHEMA)

    def fact(self) -> DataFrame:
        return self.analytics.read(FACT, fact_layouts()[0]).select(*FACT_COLUMNS)

    def write_fact(self, trips: DataFrame, mode: str = "overwrite") -> DataFrame:
        """Store trips in the layout that the fact has: by month once it was compacted."""
        by_month = self.analytics.exists(FACT) and "month" in self.analytics.read(FACT).columns
        rows = trips.withColumn("month", month_first_day("pickup_ts")) if by_month else trips
        return self.analytics.write(rows, FACT, mode, partition_by=["month"] if by_month else None).select(*FACT_COLUMNS)

    def fact_sums(self) -> dict[str, DataFrame]:
        """The partial aggregates of the stored fact, summed anew if a run ended between writing it and them."""
        layouts = fact_layouts()[1]
        if all(self.sums.exists(name) for name in layouts):
            stored = {name: self.sums.read(name, layout) for name, layout in layouts.items()}
            trips = self.fact().count()
            if all((df.agg(F.sum("trips")).first()[0] or 0) == trips for df in stored.values()):
                return stored
        return write_all(self.sums, fact_sums(self.fact()))


def load_files(target: Target, deliveries: Iterable[DataFrame]) -> DataFrame:
    """Append the yellow files of ``deliveries`` that raw doesn't hold yet and that weren't withdrawn."""
    spark = target.ingest.spark
    if not target.ingest.exists("raw"):
        target.ingest.write(spark.createDataFrame([], RAW_WITH_SOURCE_SCHEMA), "raw")
    known = target.raw().select("source_file")
    if target.ingest.exists(WITHDRAWN):
        known = known.union(target.ingest.read(WITHDRAWN))
    known = F.broadcast(known.distinct())  # one row per file
    for rows in deliveries:
        new = bind_raw_columns(yellow_rows(rows)).join(known, "source_file", "left_anti").select(*RAW_WITH_SOURCE_SCHEMA.names)
        if not new.isEmpty():
            target.ingest.write(new, "raw", mode="append")
    return target.raw()


def build_and_test(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load all landed files, build every table in ``folder`` and run all declared rules on the stored tables.

    One row per table, with the number of its rules and of those that fail. All
    rules run and all tables are delivered also after a failure;
    ``quality.suite_passed`` tells whether the run as a whole passed."""
    target = Target.at(spark, folder)
    raw = load_files(target, [read_table(spark, tables_dir, name) for name in ("landed_trips", "landed_trips_v2")])
    built = build_tables(star.publish_staging(raw), read_table(spark, tables_dir, "taxi_zones"), target.analytics, target.sums)
    rules = quality.per_table(quality.evaluate(built, quality.ALL_RULES))
    counts = row_counts(spark, {"raw": raw} | built)
    schema = F.when(F.col("table_name") == "raw", "ingest").otherwise("analytics")
    return (counts.join(rules, "table_name", "left").fillna(0, ["rules", "failed_rules"])
            .select(schema.alias("schema_name"), "table_name", "row_count", "rules", "failed_rules"))


def _write_marts(target: Target, sums: dict[str, DataFrame], lookup: DataFrame) -> None:
    """Bring dimensions and marts up to date with the raw table and the sums of the fact."""
    dims = write_dimensions(target.ingest.spark, star.stage_trips(target.raw()), lookup, target.analytics)
    write_marts(sums, dims, target.analytics)


def add_missing(target: Target, wanted: DataFrame, lookup: DataFrame) -> DataFrame:
    """Append to the fact the trips of ``wanted`` that it lacks, after its last id, and update the marts.

    Stored sums only grow by those of the new trips. Returns the new fact rows."""
    target.fact_sums()
    fact = target.fact()
    last = fact.agg(F.max("trip_id")).first()[0] or 0
    missing = LastingTables.fresh(fact.sparkSession, "missing")
    with temporary_copies(fact.sparkSession):
        target.write_fact(corrections.joining(missing.write(corrections.copies_beyond(wanted, fact), "copies"), last), mode="append")
    new = target.fact().where(F.col("trip_id") > last)
    sums = {name: target.sums.write(df, name, mode="append") for name, df in fact_sums(new).items()}
    _write_marts(target, sums, lookup)
    return new


def withdraw(target: Target, files: list[str], lookup: DataFrame) -> DataFrame:
    """Take files back out of the raw table, the fact and the marts; later loads pass them over.

    Trips that stay keep their ids. Returns the fact rows removed. A run that failed
    part-way can be repeated: the raw table gives up the files' rows last."""
    spark = target.ingest.spark
    raw, fact, before = target.raw(), target.fact(), target.fact_sums()
    theirs = F.col("source_file").isin(files)
    with temporary_copies(spark):
        # Copies that other files delivered as well stay, however many of the trip's rows an earlier run removed.
        gone = raw.where(theirs)
        surplus = corrections.copies_beyond(corrections.near(fact, gone), corrections.near(raw.where(~theirs), gone))
        removed = LastingTables.fresh(spark, "withdrawn").write(corrections.leaving(fact, surplus), "trips")
    left = target.write_fact(corrections.staying(fact, removed))
    sums = {name: target.sums.write(marts.sums_without(before[name], left, removed, *keys), name)
            for name, keys in SUM_KEYS.items()}
    target.ingest.write(spark.createDataFrame([(f,) for f in files], "source_file string"), WITHDRAWN, mode="append")
    target.ingest.write(raw.where(~theirs), "raw")
    _write_marts(target, sums, lookup)
    return removed


def reload_files(target: Target, files: list[str], newest: DataFrame, lookup: DataFrame) -> DataFrame:
    """Put ``newest`` in the place of what the raw table holds of ``files``, and let the fact and the marts follow.

    Trips that stay keep their ids, and new ones are numbered after the last. Returns the
    fact rows that left (``change`` 'removed') or joined ('added'). A run that failed
    part-way can be repeated, and a second one changes nothing."""
    spark = target.ingest.spark
    theirs = F.col("source_file").isin(files)
    new_rows = bind_raw_columns(newest.where(theirs))
    raw = target.raw().where(~theirs).unionByName(new_rows)
    either = target.raw().where(theirs).unionByName(new_rows)
    fact, before = target.fact(), target.fact_sums()
    last = fact.agg(F.max("trip_id")).first()[0] or 0
    with temporary_copies(spark):
        changes = LastingTables.fresh(spark, "reloaded")
        differing = changes.write(corrections.copy_changes(corrections.near(fact, either), corrections.near(raw, either)), "differing")
        more = differing.where("copies < 0").withColumn("copies", -F.col("copies"))
        removed = changes.write(corrections.leaving(fact, differing.where("copies > 0")), "removed")
        added = changes.write(corrections.joining(more, last), "added")
    kept = corrections.staying(fact, removed)
    # Without rows, the old sums can't pass for those of the new fact if this run ends early.
    target.sums.write(before["fare_sums"].limit(0), "fare_sums")
    target.write_fact(kept.unionByName(added))
    new = fact_sums(added)
    sums = {name: target.sums.write(marts.sums_without(before[name], kept, removed, *keys).unionByName(new[name]), name)
            for name, keys in SUM_KEYS.items()}
    target.ingest.write(raw, "raw")
    _write_marts(target, sums, lookup)
    return removed.withColumn("change", F.lit("removed")).unionByName(added.withColumn("change", F.lit("added")))


def net_refunds(staged: DataFrame, lookup: DataFrame, folder: str | None = None) -> DataFrame:
    """Every refund among the trips of ``staged`` with the charge that it takes back.

    ``folder`` gets the whole fact, the fact without both sides of each pair as
    ``net_fact``, and the nine marts of the latter."""
    target = Target.at(staged.sparkSession, folder)
    fact = write_fact(target.analytics, staged, FACT)
    with temporary_copies(staged.sparkSession):
        pairs = target.analytics.write(refunds.pair_refunds(fact), "refunds")
    net = target.analytics.write(refunds.without_pairs(fact, pairs), "net_fact")
    sums = write_all(target.sums, fact_sums(net))
    dims = write_dimensions(staged.sparkSession, staged, lookup, target.analytics)
    write_marts(sums, dims, target.analytics)
    return pairs


def backfill_late_trips(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The trips that incremental loads passed over because they came late, now added to the fact.

    The fact is the one that loading file by file in landing order leaves. Files that
    the bucket never listed aren't loaded."""
    target = Target.at(spark, folder)
    if not target.analytics.exists(FACT):
        target.analytics.write(replay_loads_in_landing_order(spark, tables_dir), FACT)
    listed = read_table(spark, tables_dir, "bucket_listings").select(F.col("object_name").alias("source_file")).distinct()
    raw = load_files(target, [landed(spark, tables_dir).join(F.broadcast(listed), "source_file", "left_semi")])
    return add_missing(target, raw, read_table(spark, tables_dir, "taxi_zones"))


def withdraw_files(spark: SparkSession, tables_dir: str, files: list[str] | None = None,
                   folder: str | None = None) -> DataFrame:
    """The fact rows removed when ``files`` are withdrawn, by default all files delivered a second time as ``-reload``."""
    target = Target.at(spark, folder)
    raw = load_files(target, [landed(spark, tables_dir)])
    lookup = read_table(spark, tables_dir, "taxi_zones")
    if not target.analytics.exists(FACT):
        build_tables(star.stage_trips(raw), lookup, target.analytics, target.sums)
    if files is None:
        names = raw.where(F.col("source_file").endswith("-reload.parquet")).select("source_file").distinct()
        files = [r.source_file for r in names.collect()]
    return withdraw(target, files, lookup).select("trip_id", "trip_date", "total_amount")


def compact_fact_by_month(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """A fact grown load by load, rewritten so that a report on one month opens only that month's few files.

    Readers see the old files until all new ones are there; later loads are stored by
    month as well. Returns each month's figures and number of files."""
    target = Target.at(spark, folder)
    if not target.analytics.exists(FACT):
        target.analytics.write(replay_loads_in_landing_order(spark, tables_dir), FACT)
    fact = target.fact().withColumn("month", month_first_day("pickup_ts"))
    months = fact.groupBy("month").agg(
        F.count("*").alias("trips"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        F.min("trip_id").alias("first_trip_id"), F.max("trip_id").alias("last_trip_id"))
    months = LastingTables.fresh(spark, "months").write(months, "months")
    # A month's trips are cut by id into as many parts as it may have files.
    parts = F.ceil(F.col("trips") / FILE_TRIPS)
    part = F.floor((F.col("trip_id") - F.col("first_trip_id")) * parts / (F.col("last_trip_id") - F.col("first_trip_id") + 1))
    spans = months.withColumnRenamed("month", "of")
    placed = fact.join(spans, fact["month"].eqNullSafe(spans["of"])).withColumn("part", part)
    stored = target.analytics.write(placed.repartition("month", "part").select(*FACT_COLUMNS, "month"), FACT, partition_by=["month"])
    files = stored.select(F.col("month").alias("of"), F.col("_metadata.file_path").alias("file")).distinct().groupBy("of").agg(
        F.count("*").alias("files"))
    return months.join(files, months["month"].eqNullSafe(files["of"])).select(*months.columns, "files")


def trip_zones_as_of(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every trip with the zone labels valid at its pickup; the versions of the lookup are kept as ``zone_versions``."""
    versions = Target.at(spark, folder).analytics.write(zones.zone_versions(
        read_table(spark, tables_dir, "taxi_zones"), read_table(spark, tables_dir, "zone_updates")), "zone_versions")
    return zones.trip_zones_as_of(build_fact_full(spark, tables_dir), versions)
