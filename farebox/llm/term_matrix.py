"""A sparse document-term matrix, held as shards in compressed sparse rows (CSR).

Words are maximal runs without ASCII white space, told apart by case. Each shard
first numbers its own words; those short word lists, not the texts, meet in one
dictionary, whose numbers then replace the shards' own. A word's number is the
same in every shard. Null and empty texts are rows without entries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.components import stored
from farebox.llm.rows import send_library

#: Text in one shard; a longer document is a shard of its own.
SHARD_BYTES = 16 << 20
#: Words of all shards that one task of the dictionary numbers.
SLICE_WORDS = 1 << 20


def count_words(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """(words, starts, codes, counts): text k holds word ``codes[j]`` ``counts[j]`` times, for j from starts[k] to starts[k + 1]."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes, codes = [], []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        codes.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
        sizes.append(len(words))
    cells = np.repeat(np.arange(len(texts)), sizes) << 32 | np.concatenate(codes)
    cells, counts = np.unique(cells, return_counts=True)
    starts = np.searchsorted(cells >> 32, np.arange(len(texts) + 1))
    return list(numbers), starts, (cells & 0xFFFFFFFF).astype("<i4"), counts.astype("<i4")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // SHARD_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            words, starts, codes, counts = count_words([t or "" for t in part["text"].to_pylist()])
            order = np.argsort(_hashes(words), kind="stable")
            codes = np.argsort(order).astype("<i4")[codes]
            rows = pa.ListArray.from_arrays([0, len(part)], pa.concat_arrays([part["row"]]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), rows, pa.array([[words[k] for k in order]], pa.list_(pa.binary())),
                 *[pa.array([a.tobytes()], pa.binary()) for a in (starts.astype("<i8"), codes, counts)]],
                ["shard", "rows", "words", "starts", "codes", "counts"])
            shard += 1


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words))


def _by_slice(shards: DataFrame) -> DataFrame:
    """(slice, shard, first, words): each shard's words, which lie in order of their hashes, cut into ranges of hashes.

    A slice of the dictionary has about ``SLICE_WORDS`` words, all shards together."""
    slices = max(1, (shards.agg(F.sum(F.size("words"))).first()[0] or 0) // SLICE_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words in zip(batch["shard"], batch["words"]):
                where = _hashes(words.as_py()) * slices >> 32
                first = np.flatnonzero(np.diff(where, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(where[first]), pa.array([shard.as_py()] * len(first), pa.int64()), pa.array(first),
                     pa.ListArray.from_arrays(pa.array([*first, len(where)], pa.int32()), words.values)],
                    ["slice", "shard", "first", "words"])

    return shards.select("shard", "words").mapInArrow(run, "slice long, shard long, first long, words array<binary>")


def _vocabulary(part: pa.Table) -> pa.Array:
    """The distinct words of a slice in order, so that a repeated task numbers them alike."""
    words = part["words"].combine_chunks().flatten().unique()
    return words.take(pc.sort_indices(words))


def _dictionary(part: pa.Table) -> pa.Table:
    words = _vocabulary(part)
    return pa.table([words, pa.array(np.arange(len(words)) + (part["slice"][0].as_py() << 32))], ["word", "term"])


def _numbered(part: pa.Table) -> pa.Table:
    """Each shard's words of a slice as places in the slice's vocabulary."""
    words = part["words"].combine_chunks()
    places = pc.index_in(words.flatten(), _vocabulary(part))
    ends = pa.array(np.r_[0, np.cumsum(pc.list_value_length(words))], pa.int32())
    return pa.table([part["shard"], part["slice"], part["first"], pa.ListArray.from_arrays(ends, places)],
                    ["of", "slice", "first", "places"])


def _with_terms(shard: pa.Table, numbers: pa.Table) -> pa.Table:
    """A shard whose own word numbers are replaced by those of the dictionary."""
    parts = [(part << 32) + places.values.to_numpy().astype("<i8") for _, part, places in sorted(
        zip(numbers["first"].to_pylist(), numbers["slice"].to_pylist(), numbers["places"].combine_chunks()),
        key=lambda row: row[0])]
    terms = np.concatenate([np.empty(0, "<i8"), *parts])
    codes = np.frombuffer(shard["codes"][0].as_py(), "<i4")
    return pa.table([shard["shard"], shard["rows"], shard["starts"], pa.array([terms[codes].tobytes()], pa.binary()),
                     shard["counts"]], ["shard", "rows", "starts", "terms", "counts"])


def term_matrix(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(dictionary, matrix) of ``docs`` (row, a struct of any columns; text).

    The dictionary is (word binary, term long). The matrix has a row for each
    shard: its documents' ``rows``, and as little-endian bytes ``starts`` (64 bits),
    ``terms`` (64) and ``counts`` (32). Document k has the terms and counts from
    ``starts[k]`` up to ``starts[k + 1]``."""
    send_library(spark)
    binary = {n: T.StructField(n, T.BinaryType()) for n in ("starts", "codes", "terms", "counts")}
    layout = T.StructType([
        T.StructField("shard", T.LongType()), T.StructField("rows", T.ArrayType(docs.schema["row"].dataType)),
        T.StructField("words", T.ArrayType(T.BinaryType())), binary["starts"], binary["codes"], binary["counts"]])
    shards = stored(spark, docs.select("row", F.col("text").cast("string").alias("text"))
                    .mapInArrow(_shards, layout), "term-shards", compression="zstd")
    slices = _by_slice(shards).groupBy("slice")
    numbers = slices.applyInArrow(_numbered, "of long, slice long, first long, places array<int>")
    matrix = shards.drop("words").groupBy("shard").cogroup(numbers.groupBy("of")).applyInArrow(_with_terms, T.StructType(
        [layout["shard"], shards.schema["rows"], binary["starts"], binary["terms"], binary["counts"]]))
    return slices.applyInArrow(_dictionary, "word binary, term long"), matrix


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, starts, counts in zip(batch["rows"], batch["starts"], batch["counts"]):
            at = np.frombuffer(starts.as_py(), "<i8")
            upto = np.r_[0, np.cumsum(np.frombuffer(counts.as_py(), "<i4"), dtype=np.int64)][at]
            yield pa.RecordBatch.from_arrays([rows.values, pa.array(np.diff(upto)), pa.array(np.diff(at))],
                                             ["row", "n_words", "n_distinct"])


def row_totals(matrix: DataFrame) -> DataFrame:
    """(row, n_words, n_distinct): each document's row sum and its number of nonzero entries."""
    row = T.StructField("row", matrix.schema["rows"].dataType.elementType)
    return matrix.mapInArrow(_totals, T.StructType([row, *[T.StructField(n, T.LongType()) for n in ("n_words", "n_distinct")]]))
