"""Near-duplicate detection by SimHash fingerprints, found through a Golay code.

A 64-bit fingerprint is cut into segments of 23, 23 and 18 bits. Of at most 3
differing bits, either both long segments have at most one, or a segment has
none and another at most one. Each segment decodes to the indices of its nearby
codewords, which segments with one differing bit share; pairs of an index with
another index, or with a whole segment, are the keys. Fingerprints that share a
key are compared bit by bit, and components of the links are the groups.

Texts are compared once for each distinct fingerprint, so copies cost nothing.
A null or empty text has fingerprint zero and links like any other. Rows that
repeat a ``doc_id`` are one document; rows with a null ``doc_id`` take part in
no link beyond their equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farebox.llm import golay
from farebox.llm.components import components, stored
from farebox.llm.rows import field, send_library

SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SEGMENT = (1 << golay.LENGTH) - 1
EACH_BYTE = np.uint64(0x0101010101010101)
SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def simhash(text: str, shingle: int = 3) -> int:
    """Bit b is set if it is in over half the hashes of all shingles, repeats included."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    h = np.fromiter(map(xxh64_intdigest, map(b" ".join, grams), repeat(SEED)), np.uint64, n)
    # Eight counters of a byte each in one number: up to 255 hashes are added at once.
    sums = np.add.reduceat(h >> SHIFTS & EACH_BYTE, np.arange(0, n, 255), axis=1)
    counts = sums.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    bits = np.packbits((2 * counts > n).T.ravel(), bitorder="little")
    return int(bits.view("<u8")[0])


def keys_of(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: fingerprints with at most 3 differing bits share a key."""
    a, b, c = fingerprints & SEGMENT, fingerprints >> 23 & SEGMENT, fingerprints >> 46 & (1 << 18) - 1
    near_a, near_b, near_c = golay.indices(a), golay.indices(b), golay.indices(c)
    rows, keys = [], []

    def add(kind: int, exact: np.ndarray, near: np.ndarray) -> None:
        at, k = np.nonzero((near >= 0) & (exact >= 0)[:, None])
        rows.append(at)
        keys.append(kind << 40 | exact[at] << 12 | near[at, k])

    for k in range(near_b.shape[1]):
        add(0, near_b[:, k], near_a)
    add(1, a, near_c)
    add(2, b, near_c)
    add(3, c, near_a)
    add(4, c, near_b)
    return np.concatenate(rows), np.concatenate(keys)


def forest(nodes: np.ndarray, fingerprints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join what is within ``distance``, one for each node at most.

    Only nodes that nothing has reached are compared, so a dense group costs little."""
    links, left = [], np.arange(len(nodes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(fingerprints[left] ^ fingerprints[at]) <= distance
            if near.any():
                new = left[near]
                links += [(nodes[at], nodes[k]) for k in new]
                reached += list(new)
                left = left[~near]
    return links


def links_in(group: np.ndarray, nodes: np.ndarray, fingerprints: np.ndarray, distance: int,
             small: int = 8) -> list[tuple[int, int]]:
    """Links within each run of equal ``group``; small groups are compared all at once."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    links: list[tuple[int, int]] = []
    size = np.repeat(sizes, sizes)
    for step in range(1, small):
        here = np.flatnonzero((group[:-step] == group[step:]) & (size[:-step] <= small))
        near = here[np.bitwise_count(fingerprints[here] ^ fingerprints[here + step]) <= distance]
        links += zip(nodes[near], nodes[near + step])
    for at, n in zip(starts[sizes > small], sizes[sizes > small]):
        links += forest(nodes[at:at + n], fingerprints[at:at + n], distance)
    return links


def _links(keyed: DataFrame, distance: int) -> DataFrame:
    """Compares rows (key, part, node, fingerprint) that come sorted by key and part."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[np.ndarray] = []

        def linked(rows: np.ndarray) -> pd.DataFrame:
            # Keys and parts that follow each other differ in at least one of the two.
            group = np.cumsum(np.r_[0, (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)])
            found = links_in(group, rows[2], rows[3].view(np.uint64), distance) if rows.shape[1] > 1 else []
            ends = np.array(found, np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": ends.min(axis=1), "b": ends.max(axis=1)}).drop_duplicates()

        for batch in batches:
            rows = batch.to_numpy(np.int64).T
            if kept and (rows[:2, -1] == kept[0][:2, 0]).all():
                kept.append(rows)
                continue
            rows = np.concatenate([*kept, rows], axis=1)
            last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            upto = last[-1] + 1 if len(last) else 0
            kept = [rows[:, upto:]]
            if upto:
                yield linked(rows[:, :upto])
        if kept:
            yield linked(np.concatenate(kept, axis=1))

    return keyed.mapInPandas(run, "a long, b long")


def near_links(spark: SparkSession, classes: DataFrame, distance: int = 3, block: int = 4_096) -> DataFrame:
    """Links (a, b) between ``classes`` (node, fingerprint) that join all within ``distance`` (3 at most).

    A key shared by more than ``block`` fingerprints is compared in pairs of
    blocks, each pair in a task of its own."""
    if distance > 3:
        raise ValueError("the keys cover up to 3 differing bits")

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fp = batch["fingerprint"].to_numpy(np.int64)
            at, key = keys_of(fp)
            yield pd.DataFrame({"key": key, "node": batch["node"].to_numpy()[at], "fingerprint": fp[at]})

    keyed = classes.select("node", "fingerprint").mapInPandas(keys, "key long, node long, fingerprint long")
    large = keyed.groupBy("key").count().where(F.col("count") > block)
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    # Block i meets block j in the part numbered i * blocks + j, i <= j.
    parts = F.when(F.col("count").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.least(j, own) * blocks + F.greatest(j, own)))
    spread = (keyed.join(large, "key", "left").select("key", F.explode(parts).alias("part"), "node", "fingerprint")
              .repartition("key", "part").sortWithinPartitions("key", "part"))
    return _links(spread, distance)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint as hex, component_id) of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that
    differ in at most ``distance`` bits."""
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    send_library(spark)
    hashed = stored(spark, docs.select(
        field("doc_id").cast("long").alias("doc_id"),
        fingerprint(F.coalesce(field("text").cast("string"), F.lit(""))).alias("fingerprint")), "fingerprints")
    classes = stored(spark, hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "classes")
    known = classes.where("node IS NOT NULL")
    found = components(spark, near_links(spark, known, distance))
    found = classes.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return hashed.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(spark: SparkSession, docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates.

    Documents without an id are kept."""
    groups = near_duplicates(spark, docs, shingle, distance)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*[field(c) for c in docs.columns]).union(docs.where("doc_id IS NULL"))
