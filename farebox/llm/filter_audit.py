"""How five quality filters interact, whatever order they run in.

A document fails filter A with under 200 words; B if fewer than half its words
are distinct; C if over 2% of its characters are capitals A-Z; D if it holds any
of ``#$%&*|``; E if a document with a smaller id has the same text. A and B come
from the row sums and nonzero counts of a document-term matrix.

Equal texts fail A to D alike, so only the first document of each text must be
told apart for E: one grouped minimum finds it, and counts do the rest. No
document is joined to its copies.

Null texts count as empty, null sources as ''. Of rows that repeat a document's
id and text, one counts as the first. Documents without a label are neither
good nor toxic. No documents give no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.llm.rows import field
from farebox.llm.term_matrix import row_totals, term_matrix

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = "[#$%&*|]"
ORDERS = ["".join(p) for p in permutations("ABCDE")]


def failures(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, failed): the letters of the filters A to D that each document fails."""
    text = F.coalesce(field("text").cast("string"), F.lit(""))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    row = F.struct(field("doc_id").alias("doc_id"), F.coalesce(field("source").cast("string"), F.lit("")).alias("part"),
                   F.sha2(text.cast("binary"), 256).alias("digest"),
                   (100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)).alias("capitals"),
                   text.rlike(MARKS).alias("marks"))
    _, matrix = term_matrix(spark, docs.select(row.alias("row"), text.alias("text")))
    fails = {"A": F.col("n_words") < MIN_WORDS,
             "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             "C": F.col("row.capitals"), "D": F.col("row.marks")}
    return row_totals(matrix).select("row.doc_id", "row.part", "row.digest", F.concat(
        *[F.when(fail, F.lit(letter)).otherwise("") for letter, fail in fails.items()]).alias("failed"))


def cells(rows: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): counts of documents by the set of filters they fail, E included.

    ``rows`` are those of ``failures`` with the labels ``good`` and ``toxic`` (0 or 1)."""
    what = ("part", "failed", "good", "toxic")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", *what)).alias("f")).select(*[f"f.{c}" for c in what])

    def counted(df: DataFrame, failed: Column, sign: int) -> DataFrame:
        return df.groupBy("part", failed.alias("failed")).agg(
            F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).select(
                "part", "failed", *[(sign * F.col(c)).alias(c) for c in ("n", "good", "toxic")])

    copies = F.concat("failed", F.lit("E"))
    signed = counted(rows, copies, 1).union(counted(first, copies, -1)).union(counted(first, F.col("failed"), 1))
    return signed.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


def interactions(counts: DataFrame) -> DataFrame:
    """A row for each part, order of the filters and step in it, from the counts of ``cells``."""
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))
    steps = (parts.withColumn("filter_order", F.explode(F.lit(ORDERS)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
             .withColumns({"letter": F.substring("filter_order", F.col("step"), F.lit(1)),
                           "earlier": F.substring("filter_order", F.lit(1), F.col("step") - 1)}))

    def passes(cell: Column, letters: Column) -> Column:
        return F.call_function("translate", cell["failed"], letters, F.lit("")) == cell["failed"]

    def total(condition, value=lambda cell: cell["n"]) -> Column:
        return F.aggregate(F.filter("cells", condition), F.lit(0).cast("long"), lambda s, cell: s + value(cell))

    def fails(cell: Column) -> Column:
        return cell["failed"].contains(F.col("letter"))

    def removed(cell: Column) -> Column:
        return fails(cell) & passes(cell, F.col("earlier"))

    return steps.select(
        "part", "filter_order", "step",
        total(lambda cell: ~fails(cell) & passes(cell, F.col("earlier"))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda cell: fails(cell) & ~passes(cell, F.col("earlier"))).alias("redundant"),
        total(lambda cell: cell["failed"] == F.col("letter")).alias("unique_fails"),
        total(removed, lambda cell: cell["good"]).alias("good_lost"),
        total(removed, lambda cell: cell["toxic"]).alias("toxic_lost"),
        # Of the filters that a document fails, each runs first in an equal share of all orders.
        total(fails, lambda cell: cell["n"] * F.floor(F.lit(len(ORDERS)) / F.length(cell["failed"]))).alias("shapley"))


def audit(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the five filters and step: what the step's filter removes and what it costs.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and toxic."""
    marked = labels.groupBy("doc_id").agg(
        *[F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    rows = failures(spark, docs).join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    return interactions(cells(stored(spark, rows, "failures")))
