"""Incremental loads: the declarative replay against a load-by-load brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.jobs import incremental as jobs
from farebox.jobs.models import landed
from farebox.plans import incremental, star
from farebox.schemas import FACT_COLUMNS, RAW_WITH_SOURCE_SCHEMA
from farebox.session import read_table

NO_AUDIT = [c for c in FACT_COLUMNS if c != "loaded_at"]


def _sequential(spark, raw, loads):
    """Brute force: apply the incremental load file by file on the driver."""
    order = [r.source_file for r in loads.orderBy("load_rank").collect()]
    fact = None
    for i, name in enumerate(order):
        staged = star.stage_trips(raw.where(F.col("source_file") == name))
        if i == 0:
            fact = star.fact_full(staged)
        else:
            mark, last_id = star.high_water_mark(fact)
            fact = fact.unionByName(star.fact_increment(staged, mark, last_id))
        fact = fact.cache()
    return fact


def test_replay_equals_sequential_loads(spark, small_dir):
    raw = landed(spark, small_dir)
    loads = incremental.landing_order(read_table(spark, small_dir, "bucket_listings"), raw)
    got = sorted(tuple(r) for r in incremental.replay_loads(raw, loads).select(*NO_AUDIT).collect())
    want = sorted(tuple(r) for r in _sequential(spark, raw, loads).select(*NO_AUDIT).collect())
    assert got == want
    ids = [r[0] for r in got]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_late_rows_account_for_every_row(spark, small_dir):
    df = jobs.late_rows_skipped(spark, small_dir)
    for r in df.collect():
        assert r.batch_rows == r.loaded_rows + r.unparsable_rows + r.late_rows
    total_loaded = df.agg(F.sum("loaded_rows")).first()[0]
    assert total_loaded == jobs.replay_loads_in_landing_order(spark, small_dir).count()


def test_incremental_job_equals_two_load_replay(spark, small_dir):
    raw = landed(spark, small_dir)
    loads = incremental.cutoff_loads(read_table(spark, small_dir, "bucket_listings"), raw)
    got = sorted(tuple(r) for r in jobs.build_fact_incremental(spark, small_dir).select(*NO_AUDIT).collect())
    want = sorted(tuple(r) for r in incremental.replay_loads(raw, loads).select(*NO_AUDIT).collect())
    assert got == want


def _rows(spark, rows):
    # Made-up trips: only the pickup text and the file name matter here.
    data = []
    for pickup, source in rows:
        vals = {c: None for c in RAW_WITH_SOURCE_SCHEMA.names}
        vals.update(tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup, source_file=source, vendorid=1)
        data.append(tuple(vals[c] for c in RAW_WITH_SOURCE_SCHEMA.names))
    return spark.createDataFrame(data, RAW_WITH_SOURCE_SCHEMA)


def test_strict_mark_skips_equal_and_late_rows(spark):
    raw = _rows(spark, [("2024-01-01 10:00:00", "yellow_a"), ("bad", "yellow_a"), (None, "yellow_a"),
                        ("2024-01-01 09:59:59", "yellow_b"), ("2024-01-01 10:00:00", "yellow_b"),
                        ("2024-01-01 10:00:01", "yellow_b"), ("junk", "yellow_b")])
    loads = spark.createDataFrame([("yellow_a", 1), ("yellow_b", 2)], "source_file string, load_rank int")
    fact = incremental.replay_loads(raw, loads).orderBy("trip_id").collect()
    assert [(r.trip_id, r.tpep_pickup_datetime) for r in fact] == [
        (1, "2024-01-01 10:00:00"), (2, "bad"), (3, "2024-01-01 10:00:01")]
    assert fact[2].pickup_ts == dt.datetime(2024, 1, 1, 10, 0, 1)
    late = {r.source_file: (r.batch_rows, r.loaded_rows, r.unparsable_rows, r.late_rows)
            for r in incremental.late_rows_skipped(raw, loads).collect()}
    assert late == {"yellow_a": (3, 2, 1, 0), "yellow_b": (4, 1, 1, 2)}


def test_empty_mark_admits_every_parsable_row(spark):
    raw = _rows(spark, [("bad", "yellow_a"), ("2024-01-01 10:00:00", "yellow_b"), ("2024-01-01 11:00:00", "yellow_b")])
    existing = star.fact_full(star.stage_trips(raw.where("source_file = 'yellow_a'")))
    mark, last_id = star.high_water_mark(existing)
    assert mark is None and last_id == 1
    inc = star.fact_increment(star.stage_trips(raw.where("source_file = 'yellow_b'")), mark, last_id)
    assert sorted(r.trip_id for r in inc.collect()) == [2, 3]
