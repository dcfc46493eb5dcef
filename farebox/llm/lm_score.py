"""Scoring documents by the cross-entropy difference of two n-gram models.

The target model counts pairs of BPE ids in documents labelled good, the
background model those of all documents. Both are smoothed alike by how often
an id occurs at all, so a token's two losses differ by its use alone. A
document's score is its mean difference: lower is closer to the target. Its own
pairs are taken out of both models first, so a label alone doesn't improve it.

Every pair of every document counts. The common ones, at most ``COMMON``, are
looked up where the documents are read; all others are joined to their counts.
Null and empty texts have no tokens and null scores; without labelled documents
both models are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.llm.rows import field, send_library
from farebox.llm.tokens import byte_bpe

COMMON = 1 << 20
CHUNK_TOKENS = 4 << 20
PRIOR = 5.0
#: Of a pair: how often it occurs, the share of its second id in all tokens, and how often its first id leads a pair.
MODEL = ("n", "share", "before")


def token_ids(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids): every text's BPE ids as little-endian 32-bit integers."""
    @F.pandas_udf("binary")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(byte_bpe(vocabulary).ids)

    return docs.select(field("doc_id").alias("doc_id"),
                       split(F.coalesce(field("text").cast("string"), F.lit(""))).alias("ids"))


def pairs_of(ids: bytes) -> np.ndarray:
    """Each token's id with the id before it in the upper half; the first follows id 0."""
    ids = np.frombuffer(ids, "<u4").astype(np.int64)
    return np.r_[0, ids[:-1]] << 32 | ids if len(ids) else ids


def loss(log, n, share, before, own, own_before):
    """Loss in nats of a pair's second id, without the document's own pairs; for arrays and for columns."""
    return -log((n - own + PRIOR * share) / (before - own_before + PRIOR))


def count_pairs(docs: DataFrame) -> DataFrame:
    """(pair, n, n_target) over all documents; ``good`` is 1 for those of the target model."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(held: list[np.ndarray], good: int) -> pd.DataFrame:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"pair": pairs, "n": n, "n_target": n * good})

        for batch in batches:
            for good, documents in batch.groupby("good")["ids"]:
                held, size = [], 0
                for ids in documents:
                    held.append(pairs_of(ids))
                    size += len(held[-1])
                    if size >= CHUNK_TOKENS:
                        yield counted(held, good)
                        held, size = [], 0
                if held:
                    yield counted(held, good)

    return (docs.mapInPandas(run, "pair long, n long, n_target long")
            .groupBy("pair").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")))


def with_shares(counts: DataFrame) -> DataFrame:
    """``counts`` with the columns of MODEL for both models. There are as many first and second ids as the vocabulary has."""
    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    sums = [F.sum("n"), F.sum("n_target")]
    before = counts.groupBy(first.alias("first")).agg(*[s.alias(c) for s, c in zip(sums, ("before", "before_target"))])
    after = counts.groupBy(second.alias("second")).agg(*[s.alias(c) for s, c in zip(sums, ("after", "after_target"))])
    size, *totals = after.agg(F.count("*"), F.sum("after"), F.sum("after_target")).first()
    shares = [((F.col(c) + 1) / F.lit(float((total or 0) + size))).alias(s) for c, s, total in
              zip(("after", "after_target"), ("share", "share_target"), totals)] if size else [
                  F.lit(1.0).alias("share"), F.lit(1.0).alias("share_target")]
    return (counts.withColumns({"first": first, "second": second}).join(F.broadcast(before), "first")
            .join(F.broadcast(after.select("second", *shares)), "second").drop("first", "second"))


def score(spark: SparkSession, docs: DataFrame, labels: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, n_tokens, target_loss, background_loss, score): mean losses per token.

    ``labels`` (doc_id, quality, toxic) names the good documents; ``vocabulary``
    is a byte-level BPE rank file."""
    send_library(spark)
    good = (labels.where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
            .withColumn("good", F.lit(1)).hint("merge"))  # labels grow with the documents
    # Splitting is most of the work, so each text is split once.
    texts = stored(spark, token_ids(docs, vocabulary), "token-ids", compression="zstd")
    texts = texts.join(good, "doc_id", "left").fillna(0, ["good"])
    counts = stored(spark, count_pairs(texts.select("ids", "good")), "pairs")
    total, labelled = counts.agg(F.sum("n"), F.sum("n_target")).first()
    if not labelled:
        counts, texts = counts.withColumn("n_target", F.col("n")), texts.withColumn("good", F.lit(1))
    model = with_shares(counts)
    common = F.col("n") * COMMON > (total or 0)
    known = model.where(common).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast({c: known[c].to_numpy() for c in known})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row for each document, with its sums over common pairs, and one for each other pair in it."""
        known, row = shared.value, TaskContext.get().partitionId() << 36
        for batch in batches:
            heads, others = [], []
            for ids, good in zip(batch["ids"], batch["good"]):
                pairs, own = np.unique(pairs_of(ids), return_counts=True)
                starts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
                own_before = np.repeat(np.add.reduceat(own, starts), np.diff(np.r_[starts, len(pairs)])) if len(own) else own
                at = np.searchsorted(known["pair"], pairs)
                here = np.zeros(len(pairs), bool)
                inside = at < len(known["pair"])
                here[inside] = known["pair"][at[inside]] == pairs[inside]
                at, k, b = at[here], own[here], own_before[here]
                sums = [float(k @ loss(np.log, *(known[c + end][at] for c in MODEL), k * part, b * part))
                        for end, part in (("_target", good), ("", 1))]
                heads.append((row, int(own.sum()), *sums, -1 - row, 0, 0, good))  # no pair is negative
                others.append(np.c_[np.full((~here).sum(), row), pairs[~here], own[~here], own_before[~here],
                                    np.full((~here).sum(), good)])
                row += 1
            names = ["row", "n_tokens", "target", "background", "pair", "own", "own_before", "good"]
            yield pd.DataFrame(heads, columns=names).assign(doc_id=batch["doc_id"].array)
            rest = pd.DataFrame(np.concatenate(others), columns=["row", "pair", "own", "own_before", "good"])
            yield rest.assign(n_tokens=0, target=0.0, background=0.0, doc_id=pd.Series([None] * len(rest), dtype=object))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    rows = texts.mapInPandas(run, f"row long, doc_id {id_type}, n_tokens long, target double, background double, "
                                  "pair long, own long, own_before long, good long")
    joined = rows.join(model.where(~common), "pair", "left")

    def summed(base: str, end: str, part: Column) -> Column:
        of_pair = F.col("own") * loss(F.log, *(F.col(c + end) for c in MODEL), F.col("own") * part, F.col("own_before") * part)
        return F.sum(F.when(F.col("pair") < 0, F.col(base)).otherwise(of_pair)) / F.max("size")

    sums = joined.withColumn("size", F.when(F.col("n_tokens") > 0, F.col("n_tokens"))).groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        summed("target", "_target", F.col("good")).alias("target_loss"),
        summed("background", "", F.lit(1)).alias("background_loss"))
    return sums.select("doc_id", "n_tokens", "target_loss", "background_loss",
                       (F.col("target_loss") - F.col("background_loss")).alias("score"))
