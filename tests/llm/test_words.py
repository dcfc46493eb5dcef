"""Filter interactions, quality scores and spelling variants over small, odd documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from farebox.llm import boosting, filter_audit, quality_model, spelling, term_matrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"word{k % 997}" for k in range(150_000))
#: Made-up texts: empty, white space only, repeated, very long, and with marks and capitals.
TEXTS = [None, "", " \n\t ", "One.", "one.", LONG, "a b c d e f g h " * 40, "x y  y\n z ", "A|B LOUD $ " * 9, "naïve café   日本語",
         LONG, "One.", " ".join(f"w{k}" for k in range(300)), "One.", " ".join(f"w{k}" for k in range(300))]
SCHEMA = "doc_id long, text string, source string, row string, part string, word string, statistics string"


@pytest.fixture(scope="module")
def docs(spark):
    """Also has columns named like the operators' working columns."""
    rows = [(k, t, None if k % 3 == 0 else f"s{k % 3}", "r", "p", "w", "s") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(k, k % 2, int(k % 5 == 0)) for k in range(len(TEXTS)) if k % 7] + [(3, None, None), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("slice_words", [term_matrix.SLICE_WORDS, 100])
def test_matrix_holds_every_count(spark, docs, monkeypatch, slice_words):
    monkeypatch.setattr(term_matrix, "SLICE_WORDS", slice_words)  # the smaller bound makes many slices
    dictionary, matrix = term_matrix.term_matrix(spark, docs.selectExpr("struct(doc_id) AS row", "text"))
    names = {r.term: bytes(r.word).decode() for r in dictionary.collect()}
    assert len(set(names.values())) == len(names)
    found = {}
    for shard in matrix.collect():
        starts, terms, counts = (np.frombuffer(shard[c], t) for c, t in (("starts", "<i8"), ("terms", "<i8"), ("counts", "<i4")))
        for k, row in enumerate(shard.rows):
            at = slice(starts[k], starts[k + 1])
            found[row.doc_id] = {names[t]: c for t, c in zip(terms[at], counts[at])}
    assert found == {k: Counter(WORD.findall(t or "")) for k, t in enumerate(TEXTS)}


def test_words_are_numbered_in_order_of_appearance():
    words, starts, codes, counts = term_matrix.count_words(["b a b", "", "a c"])
    assert words == [b"b", b"a", b"c"] and list(starts) == [0, 2, 2, 4]
    assert list(codes) == [0, 1, 1, 2] and list(counts) == [2, 1, 1, 1]


def test_filters_equal_a_run_in_every_order(spark, docs, labels):
    marked = defaultdict(lambda: (0, 0), {r.doc_id: (int(r.quality == 1), int(r.toxic == 1)) for r in labels.collect() if r.quality is not None})
    rows, seen = [], set()
    for k, text in enumerate(TEXTS):
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        rows.append(("" if k % 3 == 0 else f"s{k % 3}", {f for f, failed in fails.items() if failed}, *marked[k]))
    expected, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        left = rows
        for step, letter in enumerate(order, 1):
            for part in {r[0] for r in rows}:
                of_part = [r for r in rows if r[0] == part]
                here = [r for r in left if r[0] == part]
                gone = [r for r in here if letter in r[1]]
                failing = [r for r in of_part if letter in r[1]]
                expected[part, order, step] = (len(here) - len(gone), len(gone), len(failing) - len(gone),
                                               sum(r[1] == {letter} for r in of_part), sum(r[2] for r in gone), sum(r[3] for r in gone))
                shapley[part, letter] += len(gone)
            left = [r for r in left if letter not in r[1]]
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(spark, docs, labels).collect()}
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_one_of_rows_with_the_same_id_and_text_is_the_first(spark, labels):
    twice = spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (None, None, None)], "doc_id long, text string, source string")
    counts = {(r.part, r.failed): r.n for r in filter_audit.cells(
        filter_audit.failures(spark, twice).selectExpr("*", "0 AS good", "0 AS toxic")).collect() if r.n}
    assert counts == {("a", "A"): 1, ("a", "AE"): 1, ("", "A"): 1}


def test_no_documents_give_no_rows(spark, none, labels):
    assert filter_audit.audit(spark, none, labels).count() == 0
    assert quality_model.score(spark, none, labels).count() == 0
    assert spelling.group_variants(spark, spelling.count_words(none)).count() == 0


def test_trees_learn_a_planted_rule():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 5))
    y = ((x[:, 0] > 0.6) ^ (x[:, 1] > 0.3)).astype(float)
    forest = boosting.fit(x[:3000], y[:3000])
    assert ((forest.probability(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert forest.probability(x[:0]).shape == (0,)


def test_flattened_trees_equal_a_walk_by_hand():
    rng = np.random.default_rng(1)
    x = rng.random((50, 3))
    forest = boosting.fit(x, (x[:, 2] > 0.5).astype(float), trees=7, depth=3, least=0.1)
    for row, p in zip(x, forest.probability(x)):
        total = forest.start
        for feature, threshold, value in zip(forest.feature, forest.threshold, forest.value):
            at = 0
            while at < len(feature):
                at = 2 * at + (2 if row[feature[at]] > threshold[at] else 1)
            total += value[at - len(feature)]
        assert p == pytest.approx(1 / (1 + np.exp(-total)))


def test_every_document_gets_a_score(spark, docs, labels):
    rows = quality_model.score(spark, docs, labels).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    equal = {r.doc_id: r.score for r in rows}
    assert equal[5] == equal[10] and equal[0] == equal[1] == equal[2]
    unlabelled = quality_model.score(spark, docs, labels.where("quality = 1")).collect()
    assert len({r.score for r in unlabelled}) == 1


def test_held_out_documents_are_told_apart(spark, mid_dir):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    known = labels.where("doc_id % 4 > 0")
    rows = quality_model.score(spark, docs, known).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.95 * len(rows)


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    """Made-up words over few letters, so that many are near, with chains of ever more common ones."""
    rng = np.random.default_rng(2)
    made = {"".join(rng.choice(list("abé"), rng.integers(7, 12))): int(10 ** rng.uniform(0.4, 4)) for _ in range(1500)}
    return made | {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 700, "x" * 5000: 3, "x" * 5001: 40, "rare" * 3: 1}


@pytest.mark.parametrize("group", [spelling.GROUP, 40])
def test_variants_equal_a_comparison_of_all_words(spark, words, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)  # the smaller bound splits many groups
    counts = spark.createDataFrame(list(words.items()), "word string, n long")
    known = {w: n for w, n in words.items() if n >= 2}
    around = {w: [v for v in known if abs(len(v) - len(w)) < 2 and near(v, w)] for w in known}
    best = {w: min(vs, key=lambda v: (-known[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if known[v] >= 10 * known[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    assert {r.word: tuple(r)[1:] for r in spelling.group_variants(spark, counts).collect()} == {
        w: (form.get(w), root(w), n, len(around[w]), known.get(form.get(w))) for w, n in known.items()}


def test_words_are_counted_in_all_texts(spark):
    texts = ["Señorita, señorita! ÉCOLES écoles", None, "日本語señoritaĀlongword Longword's", "short"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == {"señorita": 3, "longword": 2}
