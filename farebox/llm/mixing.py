"""Mixing sources to target weights by iterative proportional fitting.

Documents are tallied by source, language and topic. The table of token counts
is raked until its margins match the targets, and each cell's share to keep
becomes the probability with which its documents are sampled.

Nulls are a value of their own. Every combination that occurs is a cell, however
few tokens it has; the cells are raked in the driver's memory, where each takes
about a hundred bytes. Equal ``doc_id`` values share one draw.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.llm.rows import field, packed, send_library, unpacked

BUCKETS = 2_048
UNIT = 1 << 20  # sums are kept in whole parts of this size, so their order doesn't matter


def word_counts(text: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Words of a text, and the buckets they hash to with their counts."""
    words = text.encode().split()
    buckets, counts = np.unique(np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS, return_counts=True)
    return len(words), buckets, counts


def word_vectors(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(buckets, counts) of every text with words, as little-endian integers of 16 and 32 bits."""
    @F.pandas_udf("buckets binary, counts binary")
    def count(texts: pd.Series) -> pd.DataFrame:
        found = [word_counts(t)[1:] for t in texts]
        return pd.DataFrame({"buckets": [b.astype("<u2").tobytes() for b, _ in found],
                             "counts": [c.astype("<u4").tobytes() for _, c in found]})

    texts = docs.select(F.coalesce(field("text").cast("string"), F.lit("")).alias("text"))
    return stored(spark, texts.select(count("text").alias("v")).select("v.*"), "vectors").where("length(buckets) > 0")


def bucket_sums(vectors: DataFrame, groups: int, weigh: Callable) -> np.ndarray:
    """Sums by group and bucket over all vectors.

    ``weigh`` gets the buckets and counts of many vectors and where each starts,
    and returns the group and weight of every entry."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(groups * BUCKETS)
        for batch in batches:
            buckets = np.frombuffer(b"".join(batch["buckets"]), "<u2").astype(np.int64)
            counts = np.frombuffer(b"".join(batch["counts"]), "<u4")
            starts = np.cumsum([0, *(len(b) // 2 for b in batch["buckets"])])[:-1]
            group, weight = weigh(buckets, counts, starts)
            sums += np.bincount(group * BUCKETS + buckets, np.rint(weight * UNIT), len(sums))
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"at": at, "total": sums[at].astype(np.int64)})

    found = vectors.mapInPandas(run, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros(groups * BUCKETS)
    out[found["at"].to_numpy(np.int64)] = found["total"].to_numpy(float) / UNIT
    return out.reshape(groups, BUCKETS)


def first_centres(vectors: DataFrame, topics: int, rarity: np.ndarray) -> np.ndarray:
    """Vectors of ``topics`` documents that all differ in their words."""
    marked = vectors.withColumn("mark", F.xxhash64("buckets", "counts"))
    marks = [r[0] for r in marked.select("mark").distinct().orderBy("mark").limit(topics).collect()]
    rows = marked.where(F.col("mark").isin(marks)).groupBy("mark").agg(F.min(F.struct("buckets", "counts")).alias("v"))
    centres = np.zeros((len(marks), BUCKETS), np.float32)
    for centre, row in zip(centres, rows.orderBy("mark").collect()):
        buckets = np.frombuffer(row["v"]["buckets"], "<u2")
        centre[buckets] = np.sqrt(np.frombuffer(row["v"]["counts"], "<u4")) * rarity[buckets]
    return unit(centres)


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_topics(spark: SparkSession, docs: DataFrame, topics: int = 8, rounds: int = 12) -> dict[str, np.ndarray]:
    """Spherical k-means over the hashed words of all documents, one grouped sum a round."""
    vectors = word_vectors(spark, docs)
    seen = bucket_sums(vectors, 1, lambda buckets, counts, starts: (0, np.ones(len(buckets))))[0]
    rarity = np.log((vectors.count() + 2) / (seen + 1)).clip(0).astype(np.float32)
    centres = first_centres(vectors, topics, rarity)

    def nearest(centres: np.ndarray) -> Callable:
        weighted = centres * rarity

        def weigh(buckets: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            root, sizes = np.sqrt(counts, dtype=np.float32), np.diff(np.r_[starts, len(buckets)])
            topic = np.stack([np.add.reduceat(root * column[buckets], starts) for column in weighted]).argmax(axis=0)
            weight = root * rarity[buckets]
            length = np.sqrt(np.add.reduceat(weight * weight, starts))
            return np.repeat(topic, sizes), weight / np.repeat(np.maximum(length, 1e-9), sizes)
        return weigh

    for _ in range(rounds if len(centres) else 0):
        sums = bucket_sums(vectors, len(centres), nearest(centres))
        moved = np.where(sums.any(axis=1, keepdims=True), unit(sums), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    return {"rarity": rarity, "centres": centres}


def tokens_and_topic(model: dict[str, np.ndarray]) -> Column:
    """Struct of a text's number of words and its nearest topic; a text without words has topic 0."""
    @F.pandas_udf("tokens long, topic int")
    def describe(texts: pd.Series) -> pd.DataFrame:
        tokens, topic = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int32)
        weighted = (model["centres"] * model["rarity"]).T.copy()  # a text's own length doesn't change its nearest topic
        for i, text in enumerate(texts):
            tokens[i], buckets, counts = word_counts(text)
            if len(buckets) and weighted.size:
                topic[i] = (np.sqrt(counts) @ weighted[buckets]).argmax()
        return pd.DataFrame({"tokens": tokens, "topic": topic})

    return describe(F.coalesce(F.col("text").cast("string"), F.lit("")))


def target_shares(shares: np.ndarray, values: list[str], given: dict[str, float]) -> np.ndarray:
    """The given shares of a margin's values; the others divide the rest in proportion to ``shares``."""
    out, named = shares.copy(), np.array([v in given for v in values])
    rest = max(0.0, 1 - sum(given.get(v, 0.0) for v in values))
    out[~named] *= rest / max(out[~named].sum(), 1e-12)
    out[named] = [given[v] for v in values if v in given]
    return out / out.sum()


def rake(table: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], firm: list[np.ndarray], budget: float,
         rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Tokens to keep of each cell for ``budget`` of all tokens, and how far they miss the targets.

    That is the largest share of a margin's tokens at a wrong value, and the
    largest miss of a ``firm`` value's target relative to that target.

    ``places`` has each cell's place in every margin. Each pass scales every
    margin to its target; no cell may keep more than it has."""
    kept, total = table * budget, table.sum() * budget
    for _ in range(rounds):
        before = kept
        for place, target in zip(places, targets):
            have = np.bincount(place, kept, len(target))
            factor = np.divide(target * total, have, out=np.ones_like(have), where=have > 0)
            kept = np.minimum(kept * factor[place], table)
        if np.allclose(kept, before, rtol=1e-9, atol=0):
            break
    off = [np.abs(np.bincount(p, kept, len(t)) / total - t) for p, t in zip(places, targets)]
    relative = [(o / np.maximum(t, 1e-12))[f].max(initial=0) for o, t, f in zip(off, targets, firm)]
    return kept, np.array([max(o.sum() / 2 for o in off), max(relative)])


def largest_mix(table: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray],
                firm: list[np.ndarray] | None = None, tolerance: float = 0.002, firm_tolerance: float = 0.02) -> np.ndarray:
    """Share to keep of each cell: the largest mix whose margins meet the targets without repeating a document.

    ``firm`` marks values whose own target must be met, however small it is."""
    firm = firm or [np.zeros(len(t), bool) for t in targets]
    low, high = 0.01, 1.0
    # Where values always occur together, their targets can contradict; a small mix shows how closely all can be met.
    best, least = rake(table, places, targets, firm, 0.01)
    allowed = np.maximum([tolerance, firm_tolerance], 2 * least)
    for _ in range(14):
        budget = (low + high) / 2
        kept, miss = rake(table, places, targets, firm, budget)
        if (miss <= allowed).all():
            low, best = budget, kept
        else:
            high = budget
    return best / table


def mix(spark: SparkSession, docs: DataFrame, margins: tuple[str, ...] = ("source", "lang"), topics: int = 8,
        exponent: float = 0.85, targets: dict[str, dict[str, float]] | None = None,
        seed: int = 7) -> DataFrame:
    """The sampled documents, with ``tokens``, ``topic`` and the ``probability`` each was drawn with.

    ``targets`` gives shares of a margin's values (also for ``topic``); the others
    get the share they have once every cell's tokens are raised to ``exponent``,
    which lifts rare ones (1 leaves all as they are, 0 makes cells equal)."""
    send_library(spark)
    names = [*margins, "topic"]
    model = fit_topics(spark, docs, topics)
    d = packed(docs, text=field("text"), doc_id=field("doc_id"),
               **{f"margin_{k}": F.coalesce(field(m).cast("string"), F.lit("")) for k, m in enumerate(margins)})
    d = d.withColumn("found", tokens_and_topic(model)).select(
        "row", "doc_id", *[f"margin_{k}" for k in range(len(margins))],
        F.col("found.tokens").alias("tokens"), F.col("found.topic").alias("topic"),
        F.col("found.topic").cast("string").alias(f"margin_{len(margins)}"))
    keys = [f"margin_{k}" for k in range(len(names))]

    cells = d.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).where("tokens > 0").toPandas().sort_values(keys)
    if cells.empty:
        return unpacked(d, docs.columns, tokens=F.col("tokens"), topic=F.col("topic"), probability=F.lit(1.0))
    table = cells["tokens"].to_numpy(float)
    places, values = zip(*(pd.factorize(cells[k]) for k in keys))
    # Margins of one smoothed table can always be met together.
    smooth = table ** exponent / (table ** exponent).sum()
    given = [(targets or {}).get(name, {}) for name in names]
    aims = [target_shares(np.bincount(place, smooth), list(found), g) for place, found, g in zip(places, values, given)]
    firm = [np.array([v in g for v in found]) for found, g in zip(values, given)]
    cells["probability"] = largest_mix(table, list(places), aims, firm)
    cells = spark.createDataFrame(pa.Table.from_pandas(cells[[*keys, "probability"]], preserve_index=False))
    # A document's draw is its id's hash, as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(1 << 53)
    chosen = (d.join(cells, keys, "left").fillna(1.0, ["probability"])
              .where(draw < F.col("probability")))
    return unpacked(chosen, docs.columns, **{c: F.col(c) for c in ("tokens", "topic", "probability")})
