"""Incremental fact loads: one increment past a cutoff, and a replay of every landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.models import landed
from farebox.operators.ids import temporary_copies
from farebox.plans import incremental, star
from farebox.schemas import FACT_COLUMNS
from farebox.session import Warehouse, read_table


def _rows_of(landed_df: DataFrame, loads: DataFrame, rank: int) -> DataFrame:
    files = loads.where(F.col("load_rank") == rank).select("source_file")
    return landed_df.join(F.broadcast(files), "source_file", "left_semi")


def build_fact_incremental(spark: SparkSession, tables_dir: str, cutoff_run: int | None = None) -> DataFrame:
    """The fact of files first listed up to poll run ``cutoff_run`` (by default
    the middle one), then one incremental load of the later files.

    The existing fact is written as load 1; the mark and last id are read
    from it alone, and the increment is appended as load 2.
    """
    raw = landed(spark, tables_dir)
    loads = incremental.cutoff_loads(read_table(spark, tables_dir, "bucket_listings"), raw, cutoff_run)
    wh = Warehouse.fresh(spark, "fact_incremental")
    with temporary_copies(spark):
        existing = star.fact_full(star.stage_trips(_rows_of(raw, loads, 1)))
        existing.write.parquet(wh.path("fact/load=1"))
    # An empty fact is stored without any schema, so the reads state it.
    stored = spark.read.schema(existing.schema)
    mark, last_id = star.high_water_mark(stored.parquet(wh.path("fact/load=1")))
    with temporary_copies(spark):
        batch = star.fact_increment(star.stage_trips(_rows_of(raw, loads, 2)), mark, last_id)
        batch.write.parquet(wh.path("fact/load=2"))
    return stored.parquet(wh.path("fact")).select(*FACT_COLUMNS)


def replay_loads_in_landing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact as hourly loads would leave it: one load per file in landing order.

    Written partitioned by load, one partition per file.
    """
    raw = landed(spark, tables_dir)
    loads = incremental.landing_order(read_table(spark, tables_dir, "bucket_listings"), raw)
    wh = Warehouse.fresh(spark, "fact_replay")
    with temporary_copies(spark):
        fact = wh.write(incremental.replay_loads(raw, loads), "fact", partition_by=["load_rank"])
    return fact.select(*FACT_COLUMNS)


def late_rows_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows loaded, and rows the high-water mark skipped as unparsable or late."""
    raw = landed(spark, tables_dir)
    loads = incremental.landing_order(read_table(spark, tables_dir, "bucket_listings"), raw)
    return incremental.late_rows_skipped(raw, loads)
