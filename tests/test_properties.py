"""Property tests: exact rounding against rational arithmetic, and trip
numbering against a single global row_number on random rows."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from farebox.functions.exact import round_ratio
from farebox.jobs import models
from farebox.operators import ids
from farebox.operators.ids import number_rows
from farebox.plans import star


def half_away(x: Fraction, digits: int) -> float:
    scaled = abs(x) * 10 ** digits
    q = int(scaled)
    if scaled - q >= Fraction(1, 2):
        q += 1
    return (q if x >= 0 else -q) / 10 ** digits


ratios = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0),
                            st.integers(0, 3)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(ratios)
def test_round_ratio_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long, k int")
    got = df.select(*[round_ratio(F.col("n"), F.col("d"), k).alias(f"r{k}") for k in range(4)], "n", "d", "k").collect()
    for r in got:
        assert r[r.k] == half_away(Fraction(r.n, r.d), r.k)


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from("abc"))),
                min_size=0, max_size=60)


@settings(max_examples=8, deadline=None)
@given(rows)
def test_number_rows_matches_global_row_number(spark, data):
    df = spark.createDataFrame(data, "a int, b string").repartition(3)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    got = number_rows(df, ["a", "b"], id_col="id", start=100).select("id", "a", "b")
    want = df.select((F.row_number().over(Window.orderBy(*order)) + 100).cast("bigint").alias("id"), "a", "b")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@settings(max_examples=8, deadline=None)
@given(rows)
def test_rows_of_counted_cells_get_the_same_ids(spark, data):
    """With tasks of 5 rows, so that cells share tasks and larger ones are numbered by ranges."""
    df = spark.createDataFrame(data, "a int, b string").repartition(3)
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    want = df.select((F.row_number().over(Window.orderBy(*order)) + 100).cast("bigint").alias("id"), "a", "b")
    for most in (5, 20):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ids, "TASK_ROWS", most)
            got = number_rows(df, ["a", "b"], id_col="id", start=100, cells=[F.col("a")]).select("id", "a", "b")
            assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_trips_are_numbered_without_a_copy(spark, small_dir):
    with ids.temporary_copies(spark):
        fact = star.fact_full(star.stage_trips(models.landed(spark, small_dir)))
        assert ids._copies.get() == []
        assert fact.count() > 0
