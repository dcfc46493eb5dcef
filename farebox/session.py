"""Session settings and the shared scratch area used for lineage cuts and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Settings the jobs are designed around. AQE coalesces small shuffle
# partitions and splits skewed join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Spares a record of the calling line for each column expression, half of the time that planning a mart takes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs over 300 pieces of generated code. Spark keeps 100 by default, and would compile all of them each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Streaming aggregates without a watermark keep state for every key;
    # RocksDB holds it off-heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "farebox",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. Only in local mode,
    where every task runs on this machine, is a fresh temporary folder
    created and registered when the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="farebox-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/farebox/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def stored_parts(spark: SparkSession, folder: str, key: str) -> list[int]:
    """The numbers N of the ``key=N`` folders in ``folder`` that were written to the end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(folder)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(top):
        return []
    found = [s.getPath() for s in files.listStatus(top) if s.getPath().getName().startswith(f"{key}=")]
    return sorted(int(p.getName().partition("=")[2]) for p in found if files.exists(path(p, "_SUCCESS")))


def partition_folders(spark: SparkSession, folder: str) -> bool:
    """Whether a table's files lie in folders named after column values."""
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(s.isDirectory() and "=" in s.getPath().getName() for s in files.listStatus(top))


class Warehouse:
    """A folder of Parquet tables written by the jobs.

    With a ``version`` such as ``refresh=3`` each table is kept in a part of that
    name, so a failed write leaves the other versions as they were.

    ``write`` overwrites one table and returns it read back, so callers
    continue from the stored copy rather than recomputing its lineage.
    """

    def __init__(self, spark: SparkSession, root: str, version: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = version

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        return cls(spark, scratch_path(spark, name))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/{self.version}".rstrip("/")

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def exists(self, table: str) -> bool:
        """Whether the table was written to the end; a failed overwrite leaves none."""
        return path_exists(self.spark, f"{self.path(table)}/_SUCCESS")


class LastingTables(Warehouse):
    """A folder of Parquet tables that keep their names from run to run.

    A write lands in a new folder and counts once that is complete, so readers see
    all of a table's old rows or all of its new ones, also after a write that
    failed. An overwrite starts the table anew, as ``base=N``; an append adds
    ``added=N``. Replaced folders stay for whoever still reads them."""

    def _parts(self, table: str) -> tuple[list[str], int]:
        """The folders that make up the table now, and the next number."""
        folder = f"{self.root}/{table}"
        bases, added = (stored_parts(self.spark, folder, key) for key in ("base", "added"))
        since = max(bases, default=0)
        return ([f"{folder}/base={since}"] if bases else []) + [f"{folder}/added={n}" for n in added if n > since], max(
            [*bases, *added], default=0) + 1

    def write(self, df: DataFrame, table: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        number = self._parts(table)[1]
        key = "added" if mode == "append" and self.exists(table) else "base"
        # A folder that a failed write left behind has this number as well, and is replaced.
        # Only a static overwrite marks a partitioned table as complete.
        (df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by or [])
         .parquet(f"{self.root}/{table}/{key}={number}"))
        return self.read(table, df.schema)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        parts = self._parts(table)[0]
        if not partition_folders(self.spark, parts[0]):
            return reader.parquet(*parts)
        # Spark finds partitions below one folder at a time.
        return reduce(DataFrame.unionByName, [reader.parquet(part) for part in parts])

    def exists(self, table: str) -> bool:
        return bool(self._parts(table)[0])


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet") if "://" not in tables_dir \
        else f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str | None, name: str) -> DataFrame:
    """An input table: ``<tables_dir>/<name>.parquet``, or the catalog table
    ``name`` when no folder is given."""
    if tables_dir is None:
        return spark.table(name)
    return spark.read.parquet(table_path(tables_dir, name))
