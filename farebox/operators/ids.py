"""Gap-free row numbering in a global order, without a single-partition window.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task. Instead rows are range-partitioned on the full sort key (plus a
salt, so even a huge run of identical rows spreads over many partitions),
sorted inside each partition and tagged with their partition and position.
The tagged rows are written as a Parquet table in the shared checkpoint
folder, which fixes the partitioning for both uses below, cuts the lineage
and survives lost executors. A table of per-partition counts, one row per
partition, gives each partition its starting offset and is broadcast back.

When the order starts with something coarse that takes many values, such as the
hour of a trip, counting these cells first tells where each one's ids start. The
rows are then shuffled once and numbered as they are written, without a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import scratch_path

_POS_MASK = (1 << 33) - 1
#: Rows that one task sorts when cells are counted first; a larger cell is numbered by ranges.
TASK_ROWS = 250_000
_copies: ContextVar[list[str] | None] = ContextVar("numbered copies", default=None)


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes the tagged copies that ``number_rows`` wrote inside the block.

    The numbered rows must be stored before the block ends."""
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        for copy in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _sort_exprs(order: list[str | Column]) -> list[Column]:
    exprs = []
    for c in order:
        exprs.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return exprs


def number_rows(df: DataFrame, order: list[str | Column], id_col: str = "row_id",
                start: int | Column = 0, num_partitions: int | None = None,
                cells: list[Column] | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1 .. start + n in ``order`` (ascending, NULLs last).

    Rows that tie on the whole order get distinct ids in an arbitrary order;
    callers order by every column, so such rows are identical. ``cells`` are
    expressions that sort like the start of ``order`` but take far fewer values than
    there are rows. With them ``df`` is read twice, the first time for these alone.
    """
    if cells:
        return _number_by_cells(df, order, id_col, start, cells)
    spark = df.sparkSession
    salt = "__number_salt"
    keys = _sort_exprs(order) + [F.col(salt).asc()]
    # The range shuffle samples its whole input first and then reads it again;
    # keeping the input on executor-local disk spares a second scan and parse
    # of the source. A lost copy is recomputed from lineage.
    salted = df.withColumn(salt, F.monotonically_increasing_id()).persist(StorageLevel.DISK_ONLY)
    # Without an explicit count the range shuffle uses the session's shuffle
    # partitions and adaptive execution merges adjacent (hence still ordered)
    # ranges to a sensible size. Either way the offsets table below has at
    # most that many rows.
    ranged = (salted.repartitionByRange(num_partitions, *keys) if num_partitions
              else salted.repartitionByRange(*keys))
    tagged = (ranged
                .sortWithinPartitions(*keys)
                .withColumn("__tag", F.monotonically_increasing_id())
                .withColumn("__part", F.shiftright(F.col("__tag"), 33))
                .withColumn("__pos", F.col("__tag").bitwiseAND(F.lit(_POS_MASK)))
                .drop(salt, "__tag"))
    stored = scratch_path(spark, "numbered")
    if _copies.get() is not None:
        _copies.get().append(stored)
    try:
        tagged.write.parquet(stored)
    finally:
        salted.unpersist()
    tagged = spark.read.parquet(stored)
    # One row per partition: a bounded table, safe to broadcast.
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("__offset"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "__part")
                  .withColumn(id_col, (base.cast("bigint") + F.col("__offset") + F.col("__pos") + 1).cast("bigint"))
                  .drop("__part", "__pos", "__offset"))


def _number_by_cells(df: DataFrame, order: list[str | Column], id_col: str, start: int | Column,
                     cells: list[Column]) -> DataFrame:
    keys = [f"__cell{i}" for i in range(len(cells))]
    counted = df.select(*[c.alias(k) for c, k in zip(cells, keys)]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = sorted((tuple(r) for r in counted.collect()), key=lambda r: [(v is None, v) for v in r[:-1]])
    # Neighbouring cells share a task until it is full; ``firsts`` has the number of rows before each task's.
    places, firsts, before, large, room = [], [], 0, 0, 0
    for *cell, n in found:
        if n > TASK_ROWS:
            places.append((*cell, -1, before - large))
            large, room = large + n, 0
        else:
            if n > room:
                firsts.append(before)
                room = TASK_ROWS
            places.append((*cell, len(firsts) - 1, 0))
            room -= n
        before += n
    base = (start if isinstance(start, Column) else F.lit(start)).cast("bigint")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)) + 1
    kinds = ", ".join(f"{k} {kind}" for k, kind in counted.dtypes[:-1])
    placed = df.sparkSession.createDataFrame(places, f"{kinds}, __task int, __shift bigint")
    same = reduce(Column.__and__, [c.eqNullSafe(placed[k]) for c, k in zip(cells, keys)])
    # One row per cell: a bounded table, safe to broadcast.
    rows = df.join(F.broadcast(placed), same).drop(*keys)
    parts = []
    if firsts or not large:
        firsts = firsts or [0]
        dealt = rows.where("__task >= 0").drop("__shift").repartitionById(len(firsts), "__task")
        parts.append(dealt.sortWithinPartitions(*_sort_exprs(order))
                     .withColumn(id_col, base + F.get(F.lit(firsts).cast("array<bigint>"), "__task") + position).drop("__task"))
    if large:
        ranged = number_rows(rows.where("__task < 0").drop("__task"), order, id_col=id_col)
        parts.append(ranged.withColumn(id_col, base + F.col("__shift") + F.col(id_col)).drop("__shift"))
    return reduce(DataFrame.unionByName, parts)
