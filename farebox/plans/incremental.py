"""Incremental fact loads under a strict high-water mark on pickup time.

Each load appends only parsable trips strictly newer than the latest pickup
already in the fact (the mark); equal-time and late rows are skipped, not
queued. The first load is a full build, which also keeps rows whose pickup
text does not parse.

Replaying a sequence of loads needs no loop over loads: the mark before
load k is the running maximum of the per-load maximum pickups of loads
1..k-1 (a skipped row never exceeds the mark, so it never moves it). The
marks therefore come from one aggregate and a window over the small table
of loads, and every load is decided in a single pass over the trips. Ids
are numbered once over (load, trip order), which continues them across
loads exactly as successive appends would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.timeparts import parse_trip_time
from farebox.plans.files import file_first_seen
from farebox.plans.star import number_trips
from farebox.schemas import RAW_COLUMNS
from farebox.sources.landed import yellow_rows


def landing_order(listings: DataFrame, landed: DataFrame) -> DataFrame:
    """(source_file, load_rank): yellow files with landed rows, by first listing run, then name."""
    present = yellow_rows(landed).select("source_file").distinct()
    seen = file_first_seen(listings).select(F.col("object_name").alias("source_file"), "first_run_id")
    files = seen.join(present, "source_file")
    rank = F.row_number().over(Window.orderBy("first_run_id", "source_file"))
    return files.select("source_file", rank.alias("load_rank"))


def _decide(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """Trips of every load with ``pickup_ts``, ``load_rank``, ``mark`` and ``loaded``."""
    staged = yellow_rows(landed).select(*RAW_COLUMNS, "source_file")
    # Loads and marks have one row per file at most, which Spark can't tell from the size of the trips behind them.
    with_load = staged.join(F.broadcast(loads), "source_file")
    parsed = with_load.withColumn("pickup_ts", parse_trip_time("tpep_pickup_datetime"))
    per_load = parsed.groupBy("load_rank").agg(F.max("pickup_ts").alias("max_pickup"))
    before = Window.orderBy("load_rank").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select("load_rank", F.max("max_pickup").over(before).alias("mark"))
    decided = parsed.join(F.broadcast(marks), "load_rank")
    first = F.col("load_rank") == 1
    newer = F.col("pickup_ts").isNotNull() & (F.col("mark").isNull() | (F.col("pickup_ts") > F.col("mark")))
    loaded = (first & F.col("tpep_pickup_datetime").isNotNull()) | (~first & newer)
    return decided.withColumn("loaded", loaded)


def replay_loads(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """The fact after loading each load in ``load_rank`` order (first a full build).

    ``loads`` maps ``source_file`` to ``load_rank``; several files may share
    a rank and then load together. Returns fact columns plus ``load_rank``.
    """
    decided = _decide(landed, loads).where("loaded")
    return number_trips(decided, before=("load_rank",))


def late_rows_skipped(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """Per file: rows in the batch, rows loaded, and of the rest, unparsable and late rows."""
    decided = _decide(landed, loads)
    unparsable = ~F.col("loaded") & F.col("pickup_ts").isNull()
    late = ~F.col("loaded") & F.col("pickup_ts").isNotNull()
    return (decided.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if("loaded").alias("loaded_rows"),
        F.count_if(unparsable).alias("unparsable_rows"),
        F.count_if(late).alias("late_rows"))
        .orderBy("source_file"))


def cutoff_loads(listings: DataFrame, landed: DataFrame, cutoff: int | None = None) -> DataFrame:
    """Two loads split at poll run ``cutoff``: files first listed at or before it
    form the existing fact (rank 1), later files the batch (rank 2). The
    default cutoff is the floor of the mean of the smallest and largest run."""
    if cutoff is None:
        b = listings.agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi")).first()
        cutoff = (b["lo"] + b["hi"]) // 2
    present = yellow_rows(landed).select("source_file").distinct()
    seen = file_first_seen(listings).select(F.col("object_name").alias("source_file"), "first_run_id")
    return (seen.join(present, "source_file")
            .select("source_file", F.when(F.col("first_run_id") <= cutoff, 1).otherwise(2).alias("load_rank")))
