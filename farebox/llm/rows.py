"""Helpers shared by the text operators."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_sent_to: set[str] = set()


def send_library(spark: SparkSession) -> None:
    """Sends this package to the executors, once for each application, so that their Python finds it."""
    context = spark.sparkContext
    if context.applicationId in _sent_to:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="farebox-code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _sent_to.add(context.applicationId)


def field(name: str) -> Column:
    """The column of exactly this name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with each row held whole in the struct ``row``, beside ``columns``.

    Working columns can then have any name without clashing with the caller's."""
    return df.select(F.struct(*[field(c) for c in df.columns]).alias("row"),
                     *[c.alias(n) for n, c in columns.items()])


def unpacked(df: DataFrame, names: list[str], **columns: Column) -> DataFrame:
    """The caller's columns again, then ``columns``, which replace namesakes."""
    taken = {n.lower() for n in columns}
    kept = [F.col("row")[n].alias(n) for n in names if n.lower() not in taken]
    return df.select(*kept, *[c.alias(n) for n, c in columns.items()])


def hashed_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are fewer: those whose key hashes below the wanted share.

    The same rows in every run, and nothing but them leaves the executors."""
    share = min(1.0, rows / max(df.count(), 1))
    draw = F.shiftrightunsigned(F.xxhash64(field(key)), 11) / float(1 << 53)
    return df.where(field(key).isNotNull() & (draw < share))
