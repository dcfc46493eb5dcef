"""A learned score of document quality, from statistics of the whole text.

The statistics are computed once for every document. Boosted trees are fitted to
those of labelled documents, ``MAX_LABELLED`` at most, and then score all. Only
the text counts: neither ids nor labels, languages or sources are statistics.

Null and empty texts have all statistics 0 and get a score like any other.
Repeated rows are scored alike. Documents without an id are never learned from.
Without labels of both classes every document gets the same score.
"""

from __future__ import annotations

from collections import Counter
from zlib import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.boosting import Forest, fit
from farebox.llm.components import stored
from farebox.llm.rows import field, hashed_sample, send_library

#: The most labelled documents that trees are fitted to; beyond it a sample by hashed id.
MAX_LABELLED = 50_000
#: Scores from here on count as good.
THRESHOLD = 0.3

STATISTICS = ("words", "word_bytes", "longest_word", "distinct_words", "top_word", "repeated_next", "marked_words",
              "capitals", "digits", "symbols", "stops", "exclamations", "beyond_ascii", "breaks", "repeated_lines", "packed_size")


def statistics_of(text: str) -> list[float]:
    """The values named by ``STATISTICS``; all but the first three are shares."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size, counts = len(words), len(data), Counter(words)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in data.split(b"\n") if line.strip()]

    def held(marks: bytes) -> int:
        return int(seen[list(marks)].sum())

    return [n, sum(map(len, words)) / n, max(map(len, words)), len(counts) / n, max(counts.values()) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n, sum(not w.isalnum() for w in counts if w.isascii()) / len(counts),
            seen[65:91].sum() / size, seen[48:58].sum() / size, held(b"#$%&*<>@\\^_`{|}~") / size, held(b".,;:") / n,
            held(b"!?") / n, seen[128:].sum() / size, held(b"\n") / n, 1 - len(set(lines)) / len(lines),
            len(compress(data, 1)) / size]


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every document."""
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return texts.map(statistics_of)

    text = F.coalesce(field("text").cast("string"), F.lit(""))
    return docs.select(field("doc_id").alias("doc_id"), measured(text).alias("statistics"))


def learn(measured: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Forest:
    """Trees fitted to the ``statistics`` of documents with a ``quality`` of 0 or 1 in ``labels``."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = (hashed_sample(known, "doc_id", max_labelled).join(measured, "doc_id")
            .orderBy("doc_id").toPandas())
    return fit(np.array(rows["statistics"].to_list()).reshape(-1, len(STATISTICS)), rows["quality"].to_numpy(float))


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted): the probability that a document is good, and 1 if it reaches ``threshold``.

    ``docs`` has doc_id and text; ``labels`` has doc_id and quality, 1 for good, for
    the documents to learn from."""
    send_library(spark)
    measured = stored(spark, statistics(docs), "statistics")
    forest = learn(measured, labels)

    @F.pandas_udf("double")
    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(forest.probability(np.stack(rows)) if len(rows) else [], dtype=float)

    return measured.select("doc_id", scored("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
