"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept. ``run`` stores every
stage's result below ``spark.checkpoint.dir``, so a lost executor costs at most
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import mixing, packing, quality, secret_scan, simhash
from farebox.llm.components import stored
from farebox.llm.jobs import vocabulary_path
from farebox.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the base rule or a learned rule rejects."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_each(spark, docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks credentials inside texts; every document stays."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Samples documents towards the target weights of sources, languages and topics."""
    return mixing.mix(spark, docs).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies every stage to the documents table and returns the packed sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
