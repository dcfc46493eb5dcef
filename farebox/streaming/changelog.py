"""Publishing streaming aggregates as an append-only changelog.

An aggregation in update mode emits, per micro-batch, the keys whose totals
changed together with their new totals. Each batch is written to its own
``batch_id=N`` partition, overwriting it if the batch is replayed after a
failure, so the sink is idempotent. Readers take the latest row per key.
Writes are proportional to the changed keys, never to the whole table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(log_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's changed rows under ``log_dir``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def latest(spark: SparkSession, log_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """Current table: for each key (NULL a key of its own) the row of its latest batch."""
    log = spark.read.parquet(log_dir)
    newest = F.max(F.struct(F.col("batch_id"), *[F.col(v) for v in values])).alias("v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{v}").alias(v) for v in values])
