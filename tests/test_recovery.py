"""What happens when a read or a write fails, and on first runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.functions.timeparts import parse_trip_time
from farebox.jobs import incremental, pipeline
from farebox.operators import ids
from farebox.plans import quality, zones
from farebox.schemas import FACT_COLUMNS
from farebox.session import Warehouse, path_exists, scratch_path


def test_a_table_whose_overwrite_failed_does_not_exist(spark):
    wh = Warehouse.fresh(spark, "failing")
    wh.write(spark.range(3), "numbers")
    assert wh.exists("numbers")
    with pytest.raises(Exception):
        wh.write(spark.range(3).select(F.raise_error(F.lit("lost")).alias("id")), "numbers")
    assert not wh.exists("numbers")


def test_numbering_leaves_no_copy_behind(spark, monkeypatch):
    made = []
    monkeypatch.setattr(ids, "scratch_path", lambda spark, name: made.append(scratch_path(spark, name)) or made[-1])
    wh = Warehouse.fresh(spark, "numbers")
    with ids.temporary_copies(spark):
        stored = wh.write(ids.number_rows(spark.range(5), ["id"]), "numbers")
    assert len(made) == 1 and not path_exists(spark, made[0])
    assert sorted(tuple(r) for r in stored.select("id", "row_id").collect()) == [(i, i + 1) for i in range(5)]


def test_trip_time_followed_by_a_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:00\n",), ("2024-01-01 10:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_trip_time("t")).collect()] == [True, False]


def test_first_merge_creates_the_lookup(spark, small_dir):
    updates = spark.read.parquet(os.path.join(small_dir, "zone_updates.parquet"))
    created = zones.upsert_zone_updates(None, updates)
    assert created.count() == updates.select("location_id").distinct().count()


def test_increment_on_an_empty_fact_loads_every_parsable_trip(spark, small_dir):
    fact = incremental.build_fact_incremental(spark, small_dir, cutoff_run=-1)
    ids = fact.agg(F.min("trip_id"), F.max("trip_id"), F.count("*"), F.count("pickup_ts")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3] > 0


def test_quarantine_keeps_whole_rows_in_order(spark, small_dir):
    tables = pipeline._fact_and_dims(spark, small_dir)
    clean, bad = quality.split_quarantine(tables[quality.FACT], tables)
    assert clean.select(*FACT_COLUMNS).count() + bad.count() == tables[quality.FACT].count()
    assert set(FACT_COLUMNS) <= set(bad.columns)
