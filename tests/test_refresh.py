"""The hourly refresh over made-up trip files in a fresh folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from farebox.plans import marts
from farebox.schemas import FACT_COLUMNS
from tests.test_streaming import trip


def zones(spark):
    return spark.createDataFrame([(7, "B", "Zone 7", "S")], "location_id int, borough string, zone string, service_zone string")


def fact(spark, p):
    return spark.read.parquet(os.path.join(p.warehouse_dir, "fact")).select(*FACT_COLUMNS)


def test_mart_expressions_are_built_once(spark):
    assert marts._summed_again() is marts._summed_again()
    assert marts._means() is marts._means()


def test_generated_code_is_kept_for_the_next_refresh(spark):
    compiled = spark.sparkContext._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()

    def run() -> int:
        before = compiled.getCount()
        for n in range(120):
            spark.range(3).selectExpr(*[f"id + {i} AS c{i}" for i in range(n + 1)]).write.format("noop").mode("overwrite").save()
        return compiled.getCount() - before

    assert run() > 60 and run() < 20
