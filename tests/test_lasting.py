"""Tables under lasting names, and corrections to them, on tables with NULLs and repeated rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.jobs import lasting
from farebox.jobs.models import build_fact_full
from farebox.jobs.pipeline import build_marts
from farebox.plans import corrections, quality
from farebox.plans.zones import TRIP_ZONES_AS_OF_SQL
from farebox.schemas import RAW_COLUMNS, RAW_WITH_SOURCE_SCHEMA
from farebox.session import LastingTables, read_table
from farebox.sources.landed import yellow_rows
from tests.compare import assert_same_rows, duck


def same_trips(a, b) -> bool:
    a, b = (df.where("tpep_pickup_datetime IS NOT NULL").select(*RAW_COLUMNS) for df in (a, b))
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_marts_follow(target) -> None:
    """The stored marts are those of the stored fact."""
    fact = target.fact()
    dims = {n: target.analytics.read(n) for n in ("build_dim_date", "build_dim_zone", "build_dim_payment")}
    for name, mart in build_marts(fact, fact, dims).items():
        assert sorted(map(str, target.analytics.read(name).collect())) == sorted(map(str, mart().collect())), name


def test_a_failed_write_leaves_the_old_table(spark):
    tables = LastingTables(spark, tempfile.mkdtemp(prefix="farebox-lasting-"))
    tables.write(spark.range(3), "numbers")
    tables.write(spark.range(3, 5), "numbers", mode="append")
    for mode in ("overwrite", "append"):
        with pytest.raises(Exception):
            tables.write(spark.range(3).select(F.raise_error(F.lit("lost")).cast("bigint").alias("id")), "numbers", mode=mode)
        assert sorted(r.id for r in tables.read("numbers").collect()) == [0, 1, 2, 3, 4]
    tables.write(tables.read("numbers").where("id > 2"), "numbers")
    assert sorted(r.id for r in tables.read("numbers").collect()) == [3, 4]


def test_a_second_build_gives_the_same_tables(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="farebox-build-")
    first, second = (sorted(lasting.build_and_test(spark, small_dir, folder).collect()) for _ in range(2))
    assert first == second and len(first) == 16
    assert sum(r.rules for r in first) == len(quality.ALL_RULES)
    report = spark.createDataFrame(first)
    assert not quality.suite_passed(report) and quality.suite_passed(report.where("failed_rules = 0"))
    stored = lasting.Target.at(spark, folder)
    assert {r.table_name: r.row_count for r in first if r.schema_name == "analytics"}.items() >= {
        "build_fact_full": stored.fact().count(), "mart_top_zones": 20}.items()


def test_withdrawn_files_leave_no_trace(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="farebox-withdraw-")
    removed = lasting.withdraw_files(spark, odd_dir, folder=folder)
    target = lasting.Target.at(spark, folder)
    fact = target.fact()
    others = yellow_rows(read_table(spark, odd_dir, "landed_trips")).where("source_file NOT LIKE '%-reload.parquet'")
    assert removed.count() > 0 and same_trips(fact, others)
    ids = fact.select("trip_id").union(removed.select("trip_id"))
    assert ids.distinct().count() == ids.count() == ids.agg(F.max("trip_id")).first()[0]
    # Of equal trips, those with the greatest ids have left.
    last = fact.groupBy(*RAW_COLUMNS).agg(F.max("trip_id").alias("stays"))
    gone = build_fact_full(spark, odd_dir).select("trip_id", *RAW_COLUMNS).join(removed.select("trip_id"), "trip_id")
    same = [gone[c].eqNullSafe(last[c]) for c in RAW_COLUMNS]
    assert gone.join(last, same).where("trip_id < stays").isEmpty()
    assert_marts_follow(target)
    names = [r.source_file for r in read_table(spark, odd_dir, "landed_trips").select("source_file").distinct().collect()
             if r.source_file.endswith("-reload.parquet")]
    assert lasting.withdraw_files(spark, odd_dir, names, folder).isEmpty()
    assert target.raw().where(F.col("source_file").isin(names)).isEmpty()


def test_late_trips_are_added_once(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="farebox-backfill-")
    added = lasting.backfill_late_trips(spark, odd_dir, folder)
    target = lasting.Target.at(spark, folder)
    fact = target.fact()
    listed = read_table(spark, odd_dir, "bucket_listings").select(F.col("object_name").alias("source_file")).distinct()
    wanted = yellow_rows(read_table(spark, odd_dir, "landed_trips")).join(listed, "source_file", "left_semi")
    assert same_trips(fact, wanted)
    ids = [r.trip_id for r in added.orderBy("pickup_ts").select("trip_id").collect()]
    before = fact.count() - len(ids)
    assert sorted(ids) == list(range(before + 1, before + len(ids) + 1)) and ids
    assert_marts_follow(target)
    assert lasting.backfill_late_trips(spark, odd_dir, folder).isEmpty()


def test_sums_missing_after_a_crash_are_built_anew(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="farebox-crash-")
    lasting.withdraw_files(spark, small_dir, [], folder)
    target = lasting.Target.at(spark, folder)
    whole = target.fact()
    target.analytics.write(whole.where("trip_id % 2 = 0"), lasting.FACT)  # the sums were not written after it
    trips = target.fact_sums()["place_sums"].agg(F.sum("trips")).first()[0]
    assert trips == whole.count() // 2


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_zone_labels_as_of_the_trip_equal_the_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(lasting.trip_zones_as_of(spark, folder), duck(folder), TRIP_ZONES_AS_OF_SQL)


def test_a_compacted_fact_keeps_its_rows_in_few_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(lasting, "FILE_TRIPS", 100)
    folder = tempfile.mkdtemp(prefix="farebox-compact-")
    months = lasting.compact_fact_by_month(spark, small_dir, folder).collect()
    target = lasting.Target.at(spark, folder)
    fact, ids = target.fact(), target.fact().select("trip_id")
    assert sum(r.trips for r in months) == fact.count() == ids.distinct().count()
    assert sum(r.files for r in months) == len(fact.inputFiles()) and all(r.files <= -(-r.trips // 100) for r in months)
    one = target.analytics.read(lasting.FACT).where("month = DATE'2023-05-01'")
    assert "PartitionFilters: [isnotnull(month" in one._jdf.queryExecution().toString()
    # A later load joins the fact in the same layout.
    late = fact.limit(5).withColumn("trip_id", F.col("trip_id") + 1_000_000)
    assert target.write_fact(late, mode="append").count() == fact.count() + 5
    again = lasting.compact_fact_by_month(spark, small_dir, folder)
    assert again.agg(F.sum("trips")).first()[0] == fact.count() + 5


def test_a_reloaded_file_replaces_its_trips(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="farebox-reload-")
    lasting.withdraw_files(spark, odd_dir, [], folder)
    target = lasting.Target.at(spark, folder)
    before = {r.trip_id for r in target.fact().select("trip_id").collect()}
    file = target.raw().groupBy("source_file").count().orderBy(F.desc("count")).first()["source_file"]
    # Made-up new content: one vendor's trips are gone, the others have another tip.
    newest = target.raw().where("vendorid = 2").withColumn("tip_amount", F.lit("7.77").cast("decimal(12,2)"))
    lookup = read_table(spark, odd_dir, "taxi_zones")
    changes = lasting.reload_files(target, [file], newest, lookup).select("change", "trip_id").collect()
    assert same_trips(target.fact(), target.raw())
    assert same_trips(target.raw().where(F.col("source_file") == file), newest.where(F.col("source_file") == file))
    added = {r.trip_id for r in changes if r.change == "added"}
    removed = {r.trip_id for r in changes if r.change == "removed"}
    assert added == set(range(len(before) + 1, len(before) + len(added) + 1)) and added and removed
    assert {r.trip_id for r in target.fact().select("trip_id").collect()} == before - removed | added
    assert_marts_follow(target)
    assert lasting.reload_files(target, [file], newest, lookup).isEmpty()


def test_backfilled_trips_are_stored_once(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="farebox-backfill-")
    added = lasting.backfill_late_trips(spark, small_dir, folder)
    assert not added.isEmpty() and all(folder in file for file in added.inputFiles())


def test_only_trips_near_the_withdrawn_ones_are_compared(spark, monkeypatch):
    # Made-up trips: a wrong file with one trip of each of two minutes, one of them unreadable, and 50 other minutes.
    def rows(file, *pickups):
        return spark.createDataFrame([{"tpep_pickup_datetime": p, "source_file": file} for p in pickups], RAW_WITH_SOURCE_SCHEMA)

    wrong = rows("yellow_b-reload.parquet", "2024-01-01 10:00:00", "unreadable")
    right = rows("yellow_a.parquet", "2024-01-01 10:00:00", "2024-01-01 10:00:59", "N/A", *[f"2024-01-01 11:{m}:00" for m in range(10, 60)])
    compared, compare = [], corrections.copies_beyond

    def noted(more, fewer):
        compared.append((more.count(), fewer.count()))
        return compare(more, fewer)

    monkeypatch.setattr(corrections, "copies_beyond", noted)
    target = lasting.Target.at(spark, tempfile.mkdtemp(prefix="farebox-near-"))
    raw = lasting.load_files(target, [right, wrong])
    lookup = spark.createDataFrame([(1, "Queens", "Astoria", "Boro Zone")], "location_id int, borough string, zone string, service_zone string")
    lasting.build_tables(lasting.star.stage_trips(raw), lookup, target.analytics, target.sums)
    removed = lasting.withdraw(target, ["yellow_b-reload.parquet"], lookup)
    assert sorted(r.tpep_pickup_datetime for r in removed.collect()) == ["2024-01-01 10:00:00", "unreadable"]
    assert compared == [(5, 3)] and same_trips(target.fact(), right)
