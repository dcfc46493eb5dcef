"""Running trip totals maintained as trip files stream into a folder.

Neither aggregate uses a watermark: a late row updates its own day or hour
whenever it arrives, and nothing is dropped for lateness. The state is one
row per day (or per hour and zone), held in the checkpointed state store;
progress is checkpointed too, so a restarted query never counts a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.timeparts import parse_trip_time
from farebox.schemas import RAW_SCHEMA
from farebox.sources.landed import YELLOW_PREFIX
from farebox.streaming.changelog import batch_writer, latest

DAILY_KEYS, DAILY_VALUES = ["trip_date"], ["trips", "revenue"]
HOURLY_KEYS, HOURLY_VALUES = ["window_start", "pulocationid"], ["trips"]
#: Every batch opens, saves and reports each partition of the state, which has a few million keys at most.
STATE_PARTITIONS = 8


def trip_file_stream(spark: SparkSession, folder: str, prefix: str = YELLOW_PREFIX,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the trip objects in ``folder`` whose names start with ``prefix``, as a stream.

    Every file counts whatever its age (``maxFileAge`` is raised from its
    one-week default, which would skip old files).
    """
    reader = (spark.readStream.schema(RAW_SCHEMA)
              .option("pathGlobFilter", f"{prefix}*")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def daily_totals(trips: DataFrame) -> DataFrame:
    """Trips and exact revenue per parsed pickup date (unparsable pickups left out)."""
    dated = trips.select(F.to_date(parse_trip_time("tpep_pickup_datetime")).alias("trip_date"), "total_amount")
    return (dated.where(F.col("trip_date").isNotNull()).groupBy("trip_date")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    """Pickups per one-hour tumbling window (on the hour) and pickup zone id."""
    timed = trips.select(parse_trip_time("tpep_pickup_datetime").alias("pickup_ts"), "pulocationid")
    return (timed.where(F.col("pickup_ts").isNotNull())
            .groupBy(F.window("pickup_ts", "1 hour").alias("w"), "pulocationid")
            .agg(F.count(F.lit(1)).alias("trips"))
            .select(F.col("w.start").alias("window_start"), "pulocationid", "trips"))


def publish(aggregate: DataFrame, log_dir: str, checkpoint_dir: str, name: str) -> StreamingQuery:
    """Run ``aggregate`` over everything available now, publishing changed rows per batch.

    The query copies the session's settings when it starts, so the number of state
    partitions holds for it alone."""
    conf = aggregate.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(min(int(partitions), STATE_PARTITIONS)))
    try:
        return (aggregate.writeStream.queryName(name)
                .outputMode("update")
                .foreachBatch(batch_writer(log_dir))
                .option("checkpointLocation", checkpoint_dir)
                .trigger(availableNow=True)
                .start())
    finally:
        conf.set("spark.sql.shuffle.partitions", partitions)


def run_daily_totals(spark: SparkSession, folder: str, log_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all trip files now in ``folder`` and return the current daily totals."""
    stream = trip_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    publish(daily_totals(stream), log_dir, checkpoint_dir, "daily_totals").awaitTermination()
    return latest(spark, log_dir, DAILY_KEYS, DAILY_VALUES)


def run_hourly_zone_counts(spark: SparkSession, folder: str, log_dir: str, checkpoint_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all trip files now in ``folder`` and return the current hourly zone counts."""
    stream = trip_file_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    publish(hourly_zone_counts(stream), log_dir, checkpoint_dir, "hourly_zone_counts").awaitTermination()
    return latest(spark, log_dir, HOURLY_KEYS, HOURLY_VALUES)


# --------------------------------------------------------- reference SQL
# The batch answer over all trips, which the streamed result must equal.

STREAM_DAILY_TOTALS_SQL = """
WITH p AS (
  SELECT CAST(CASE WHEN regexp_full_match(tpep_pickup_datetime, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS DATE) AS trip_date,
         total_amount
  FROM landed_trips WHERE starts_with(source_file, 'yellow_')
)
SELECT trip_date, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM p WHERE trip_date IS NOT NULL GROUP BY 1 ORDER BY 1"""

STREAM_HOURLY_ZONE_COUNTS_SQL = """
WITH p AS (
  SELECT CASE WHEN regexp_full_match(tpep_pickup_datetime, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
         THEN try_strptime(replace(tpep_pickup_datetime, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
         pulocationid
  FROM landed_trips WHERE starts_with(source_file, 'yellow_')
)
SELECT date_trunc('hour', pickup_ts) AS window_start, pulocationid, count(*) AS trips
FROM p WHERE pickup_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
