"""Landed trip objects: prefix scans and binding drifted files to the raw layout."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schemas import RAW_SCHEMA

YELLOW_PREFIX = "yellow_"
PARQUET_SUFFIX = ".parquet"
PARQUET_MARK = b"PAR1"  # the last bytes of every Parquet file


def yellow_rows(landed: DataFrame, prefix: str = YELLOW_PREFIX) -> DataFrame:
    """Rows that came from yellow-trip objects (names start with ``prefix``, case-sensitive)."""
    return landed.where(F.col("source_file").startswith(prefix))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(conf)


def list_objects(spark: SparkSession, folder: str, prefix: str = "", suffix: str = "") -> list[str]:
    """Full paths of the objects directly in ``folder`` whose names match.

    This lists names only (object-store metadata); no file is opened.
    """
    jvm, p, fs = _hadoop_fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and name.startswith(prefix) and name.endswith(suffix):
            out.append(status.getPath().toString())
    return sorted(out)


def scan_parquet_prefix(spark: SparkSession, folder: str, prefix: str = YELLOW_PREFIX,
                        schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Read the Parquet objects in ``folder`` whose names start with ``prefix``.

    The name filter is applied while listing, so other objects are never
    opened. Columns are read with the given schema and every row carries its
    object's name as ``source_file``.
    """
    return (spark.read.schema(schema)
            .option("pathGlobFilter", f"{prefix}*")
            .parquet(folder)
            .withColumn("source_file", F.col("_metadata.file_name")))


def _money(col: F.Column, source: T.DataType) -> F.Column:
    if isinstance(source, (T.DoubleType, T.FloatType)):
        return F.round(col, 2).try_cast("decimal(12,2)")
    return col.try_cast("decimal(12,2)")


def _whole(col: F.Column, source: T.DataType, target: str) -> F.Column:
    if isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(col == F.floor(col), col.try_cast(target))
    return col.try_cast(target)


def bind_raw_columns(df: DataFrame, target: T.StructType = RAW_SCHEMA,
                     keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Project ``df`` onto ``target`` by column name, ignoring case.

    Missing columns become typed NULLs and extra ones are dropped. Whole
    doubles become integers and money doubles are rounded half up to cents,
    so values keep their meaning under the raw types; text passes unchanged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            expr = c
        elif isinstance(field.dataType, T.DecimalType):
            expr = _money(c, src.dataType)
        elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
            expr = _whole(c, src.dataType, field.dataType.simpleString())
        else:
            expr = c.try_cast(field.dataType)
        cols.append(expr.alias(field.name))
    for name in keep:
        src = by_lower.get(name.lower())
        cols.append((F.col(f"`{src.name}`") if src is not None else F.lit(None).cast("string")).alias(name))
    return df.select(*cols)


def object_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema in the footer of a landed object; None if it isn't a Parquet file.

    Only content decides that: any other failure to read the object is raised."""
    try:
        return spark.read.parquet(path).schema
    except (PySparkException, Py4JJavaError):
        if _ends_like_parquet(spark, path):
            raise
        return None


def _ends_like_parquet(spark: SparkSession, path: str) -> bool:
    _, file, store = _hadoop_fs(spark, path)
    size = store.getFileStatus(file).getLen()
    if size < 2 * len(PARQUET_MARK):
        return False
    stream = store.open(file)
    try:
        stream.seek(size - len(PARQUET_MARK))
        return bytes(stream.read() for _ in PARQUET_MARK) == PARQUET_MARK
    finally:
        stream.close()


def object_schemas(spark: SparkSession, paths: list[str]) -> dict[str, T.StructType | None]:
    """``object_schema`` of several objects, read side by side."""
    with ThreadPoolExecutor(max_workers=16) as pool:
        return dict(zip(paths, pool.map(lambda path: object_schema(spark, path), paths)))


def read_objects_by_name(spark: SparkSession, schemas: dict[str, T.StructType],
                         target: T.StructType = RAW_SCHEMA) -> DataFrame | None:
    """Read landed objects, given by path with their schemas, bound to ``target``.

    Objects of one schema are read in one scan and bound by name; the scans are
    unioned. Type drift such as long against double never meets inside one
    Parquet reader.
    """
    groups: dict[str, list[str]] = {}
    for path, schema in schemas.items():
        groups.setdefault(schema.json(), []).append(path)
    parts = [bind_raw_columns(spark.read.schema(schemas[group[0]]).parquet(*group)
                              .withColumn("source_file", F.col("_metadata.file_name")), target)
             for group in groups.values()]
    return reduce(DataFrame.unionByName, parts) if parts else None
