"""Data checks and the quarantine split against reference SQL and invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.jobs import pipeline
from farebox.plans import quality
from tests.compare import assert_same_rows, duck

CASES = [
    (pipeline.check_not_null, quality.CHECK_NOT_NULL_SQL),
    (pipeline.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    (pipeline.check_expressions, quality.CHECK_EXPRESSIONS_SQL),
    (pipeline.check_relationships, quality.CHECK_RELATIONSHIPS_SQL),
    (pipeline.quarantine_invalid_trips, quality.QUARANTINE_INVALID_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fact_checks_match_reference_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(mid_dir), sql)


def test_suite_has_110_rules():
    assert len(quality.ALL_RULES) == 110
    assert len({(r.table, r.column, r.check) for r in quality.ALL_RULES}) == 110


def test_quality_report_agrees_with_individual_checks(spark, small_dir):
    report = pipeline.quality_report(spark, small_dir)
    rows = {(r.table_name, r.column_name, r.check): r.failures for r in report.collect()}
    assert len(rows) == 110
    for r in pipeline.check_not_null(spark, small_dir).collect():
        assert rows[("build_fact_full", r.column_name, "not_null")] == r.failures
    for r in pipeline.check_unique(spark, small_dir).collect():
        assert rows[(r.table_name, r.column_name, "unique")] == r.failures == 0
    # Unparsable pickup text yields the one all-NULL date row.
    assert rows[("build_dim_date", "date_id", "not_null")] == 1
    assert not quality.suite_passed(report)


def test_rule_counts_by_kind():
    kinds = {}
    for r in quality.ALL_RULES:
        kinds[r.check] = kinds.get(r.check, 0) + 1
    assert kinds == {"unique": 8, "not_null": 49, "accepted": 18, "relationship": 6, "expression": 29}


def test_null_passes_every_rule_but_not_null(spark):
    df = spark.createDataFrame([(None,), (5,), (-1,)], "x int")
    rules = [quality.Rule("t", "x", "not_null"), quality.Rule("t", "x", "accepted", values=(5,)),
             quality.Rule("t", "x", "expression", lo=0)]
    got = {r.check: r.failures for r in quality.evaluate({"t": df}, rules).collect()}
    assert got == {"not_null": 1, "accepted": 1, "expression": 1}


def test_unique_counts_repeated_values_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,), (None,), (None,)], "k int")
    got = quality.evaluate({"t": df}, [quality.Rule("t", "k", "unique")]).first()
    assert got.failures == 2 and not got.passed


def test_quarantine_partitions_the_fact(spark, small_dir):
    tables = pipeline._fact_and_dims(spark, small_dir)
    fact = tables[quality.FACT]
    clean, quarantined = quality.split_quarantine(fact, tables)
    assert clean.count() + quarantined.count() == fact.count()
    assert quarantined.where(F.size("reasons") == 0).count() == 0
