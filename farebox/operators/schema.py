"""Schema evolution of a table to the layout of a drifted batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sync_columns(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Project ``target`` onto the batch's columns and append the batch.

    Output columns are the batch's, lower-cased, in batch order and with the
    batch's types. Target columns match ignoring case and are cast to the
    batch type; batch columns the target lacks are NULL for target rows and
    target columns the batch lacks are dropped. The result must be written
    to a new location, never over the table being read.
    """
    by_lower = {f.name.lower(): f.name for f in target.schema.fields}
    target_cols, batch_cols = [], []
    for field in batch.schema.fields:
        name = field.name.lower()
        src = by_lower.get(name)
        expr = F.col(f"`{src}`").cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        target_cols.append(expr.alias(name))
        batch_cols.append(F.col(f"`{field.name}`").alias(name))
    return target.select(*target_cols).unionByName(batch.select(*batch_cols))
