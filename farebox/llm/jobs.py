"""Jobs over the text tables: each reads ``<tables_dir>/<table>.parquet`` whole and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import extract, filter_audit, lm_score, mixing, packing, quality, quality_model, secret_scan, simhash, warc
from farebox.session import read_table


#: The vocabulary's control string and its id.
MARKERS = {"<|endoftext|>": 50_256}
#: One document in this many is kept from learning, to measure on.
HELD_OUT = 5


def vocabulary_path(folder: str | None = None) -> str:
    """The BPE rank file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), vocabulary_path(), markers=MARKERS)
    return pieces.select(*[F.crc32("ids").alias("ids_crc32") if c == "ids" else c for c in pieces.columns])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))


def target_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents sampled so that sources, languages and topics meet their target weights."""
    mixed = mixing.mix(spark, read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    return warc.archive_and_read(spark, read_table(spark, tables_dir, "pages"))


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of secrets in every document."""
    return secret_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, by rules learned from the labels."""
    docs = read_table(spark, tables_dir, "documents")
    rules = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), rules).drop("text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's cross-entropy difference between good and all documents."""
    return lm_score.score(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                          vocabulary_path())


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract.extract(spark, read_table(spark, tables_dir, "pages"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    return filter_audit.audit(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels of documents that aren't held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality_model.score(spark, read_table(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
