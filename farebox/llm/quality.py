"""Quality rules: a decision list learned from labelled text statistics.

Every statistic is a Spark SQL expression over the whole text, and the learned
rules are emitted as one ordered ``CASE WHEN``, so judging documents needs no
Python on the executors.

Null and empty texts have no words and fail the fixed base rule. Without
labels of both classes no rule is learned and only the base rule rejects.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.rows import field, packed, unpacked

COUNT_NAMES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_dup_lines", "n_repeat_words")
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Ratios the rules put thresholds on, as SQL over the counts.
MEASURES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


#: The counts of one text. ``transform(array(x), name -> ...)[0]`` names a value that is used more than once.
COUNTS = rf"""
transform(array(struct(
    array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '') AS words,
    regexp_replace(text, '[^#*$%&|<>!?A-Z]+', '') AS rare,
    filter(split(text, '\\n'), line -> line RLIKE '[^\\x20\\x09-\\x0D]') AS lines)), t -> struct(
  size(t.words) AS n_words,
  length(array_join(t.words, '')) AS word_chars,
  length(regexp_replace(t.rare, '[^#*$%&|<>]+', '')) AS n_symbols,
  length(regexp_replace(t.rare, '[^A-Z]+', '')) AS n_capitals,
  length(regexp_replace(t.rare, '[^!?]+', '')) AS n_marks,
  size(t.lines) - size(array_distinct(t.lines)) AS n_dup_lines,
  transform(array(CASE WHEN size(t.words) > {WINDOW}
      THEN transform(sequence(1, size(t.words) - {WINDOW - 1}), i -> xxhash64(slice(t.words, i, {WINDOW})))
      ELSE array() END), windows ->
    transform(array(CASE WHEN size(array_distinct(windows)) < size(windows)
        THEN sort_array(transform(windows, (h, i) -> struct(h, i)))
        ELSE array() END), ordered ->
      aggregate(
        array_sort(transform(
          filter(ordered, (w, k) -> w.h <=> get(ordered, k - 1).h OR w.h <=> get(ordered, k + 1).h), w -> w.i)),
        struct(0 AS upto, 0 AS words),
        (done, i) -> struct(i + {WINDOW} AS upto, done.words + {WINDOW} - greatest(0, done.upto - i) AS words),
        done -> done.words))[0])[0] AS n_repeat_words))[0]"""


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, beside the counts of its text.

    ``n_repeat_words`` counts the words inside 8-word windows that occur twice
    or more. Windows are compared by 64-bit hash; positions are only sorted in
    texts where some hash repeats.
    """
    d = packed(docs, text=F.coalesce(field(text).cast("string"), F.lit("")))
    # A nondeterministic condition keeps Spark from copying the long expression into filters above it.
    d = d.select("row", F.when(F.spark_partition_id() >= 0, F.expr(COUNTS)).alias("counts"))
    return d.select("row", *[F.col("counts")[c].cast("long").alias(c) for c in COUNT_NAMES])


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        x = table[self.measure]
        return x >= self.threshold if self.at_least else x <= self.threshold

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>=' if self.at_least else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    hit = np.ones(n, bool)
    for c in rule:
        hit &= c.holds(table)
    return hit


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are left."""
    hit, rule = np.ones(len(bad), bool), ()
    while len(rule) < max_conditions and (~bad[hit]).any():
        p, n = (bad & hit).sum(), hit.sum()
        best, gain = None, 1e-9
        for measure, x in table.items():
            for threshold in np.unique(np.quantile(x[hit], np.linspace(0, 1, 65))):
                for at_least in (True, False):
                    c = Condition(measure, at_least, float(threshold))
                    now = hit & c.holds(table)
                    q = (bad & now).sum()
                    if q and (g := q * (math.log2(q / now.sum()) - math.log2(p / n))) > gain:
                        best, gain = c, g
        if best is None:
            break
        rule, hit = (*rule, best), hit & best.holds(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop last conditions while that doesn't lower (caught - wronged) / covered on held-back rows."""
    def worth(r: Rule) -> float:
        hit = _covers(r, table, len(bad))
        return float((bad[hit].sum() - (~bad[hit]).sum()) / max(hit.sum(), 1))

    return max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.97,
                min_cover: int = 5, max_rules: int = 12, max_conditions: int = 3) -> list[Rule]:
    """Sequential covering: grow a rule on two thirds of the rows, prune it on the
    rest, keep it if it is precise there, and go on with the rows it doesn't cover.

    Rules reject, so one that is wrong for more than ``1 - precision`` of what it
    covers ends the list."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and bad[left].any() and (~bad[left]).any():
        ids = np.flatnonzero(left)
        held = ids[2::3]
        grown = np.setdiff1d(ids, held)
        part = lambda rows: {m: x[rows] for m, x in table.items()}
        rule = _grow(part(grown), bad[grown], max_conditions)
        rule = _prune(rule, part(held), bad[held])
        hit = _covers(rule, table, len(bad)) & left
        if not rule or hit.sum() < min_cover or bad[hit].mean() < precision:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 5_000) -> list[Rule]:
    """Rules learned from at most ``max_labelled`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0: bad, 1: good). The sample takes
    the smallest hashes of ``doc_id``, so it is the same in every run."""
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = (with_counts(texts).where(~base_failed())
             .select(F.col("row.doc_id").alias("doc_id"), F.col("row.quality").alias("quality"),
                     *[F.expr(f"CAST({e} AS DOUBLE)").alias(m) for m, e in MEASURES.items()]).collect())
    found.sort(key=lambda r: r["doc_id"])
    table = {m: np.array([r[m] for r in found], float) for m in MEASURES}
    return learn_rules(table, np.array([r["quality"] == 0 for r in found], bool))


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that a document meets, from 1; null if none."""
    if not rules:
        return F.lit(None).cast("int")
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in r)} THEN {k}" for k, r in enumerate(rules, 1))
    return F.expr(f"CASE {cases} END")


def judge(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``rule`` (which rejected it) and ``kept``."""
    d = with_counts(docs, text).withColumn("rule", verdict(rules)).withColumn("base_failed", base_failed())
    out = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rule")
    return unpacked(d, docs.columns, **{c: F.col(c) for c in out}, kept=~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``."""
    d = with_counts(docs).where(~base_failed() & verdict(fit(docs, labels)).isNull())
    return unpacked(d, docs.columns)
