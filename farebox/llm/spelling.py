"""Grouping spelling variants: words that differ by one letter from a far more common one.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. A single error leaves one half of a word intact, so words meet by
their halves. There a bit-sliced index compares every word with all others at
once: for each position and letter it holds a bit for each word with that letter
there, and two sets of bits follow a word letter by letter, those without an
error so far and those with one.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
case. Null and empty texts have none. Of equally common near words the first in
code-point order wins. A table without words gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.components import stored
from farebox.llm.rows import field, send_library

MIN_LENGTH = 7
MIN_COUNT = 2
#: A word is a variant of a near word that is at least this many times as common.
MIN_RATIO = 10

#: Maps Latin-1 bytes: capitals to small letters, all but letters to spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Distinct words held by a task before it hands on their counts.
MAX_HELD = 200_000
#: Words compared at once, words of one half that one task compares, and rows of a task.
BLOCK = 4096
GROUP = 1 << 15
TASK_ROWS = 1 << 16


def words_of(text: str) -> list[bytes]:
    """The words of a text, in Latin-1."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n): how often each word of ``min_length`` letters or more occurs in all texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode("latin-1") for w in held], "n": list(held.values())})

        for batch in batches:
            for text in batch["text"]:
                held.update(w for w in words_of(text) if len(w) >= min_length)
                if len(held) > MAX_HELD:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    texts = docs.select(F.coalesce(field("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def by_halves(counts: DataFrame) -> DataFrame:
    """Every word with each of its halves, in groups of bounded size.

    A group compares words of ``size`` letters with words of ``size`` or one more. In a
    group of over ``GROUP`` words, each is dealt to a part, and every pair of parts is a
    group (``cell``) of its own: one part is searched for (``asked``) in the other (``held``)."""
    length = F.length("word")
    halves = []
    for size in (length, length - 1):
        half = F.floor(size / 2).cast("int")
        halves += [F.struct(size.alias("size"), F.lit(True).alias("first"), F.substring("word", F.lit(1), half).alias("half")),
                   F.struct(size.alias("size"), F.lit(False).alias("first"), F.right("word", size - half).alias("half"))]
    keys = ["size", "first", "half"]
    rows = counts.select("word", "n", F.explode(F.array(*halves)).alias("h")).select("word", "n", "h.*")
    large = (rows.groupBy(*keys).count().where(F.col("count") > GROUP)
             .select(*keys, F.ceil(F.col("count") / GROUP).cast("int").alias("parts")))
    rows = rows.join(large, keys, "left").fillna(1, ["parts"]).withColumn("own", F.expr("pmod(xxhash64(word), parts)"))
    cells = F.expr("filter(sequence(0, parts * parts - 1), "
                   "c -> c div parts = own OR (length(word) = size AND c % parts = own))")
    return rows.withColumn("cell", F.explode(cells)).select(
        *keys, "cell", "word", "n", F.expr("cell div parts = own").alias("held"),
        F.expr("cell % parts = own AND length(word) = size").alias("asked"))


def one_apart(asked: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers (i, j) of all words ``asked[i]`` and ``held[j]`` that differ by one letter.

    Words are rows of letters: those asked for have the same length; those held
    have that length and end in a 0, or one letter more."""
    size, lanes = asked.shape[1], -(-len(held) // 64)

    def packed(bits: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(bits), lanes * 8), np.uint8)
        some = np.packbits(bits, axis=1, bitorder="little")
        wide[:, :some.shape[1]] = some
        return wide.view("<u8")

    def index(position: int) -> np.ndarray:
        """For each letter, the words that have it at ``position``."""
        found = np.zeros((256, lanes), "<u8")
        letters = np.unique(held[:, position])
        found[letters] = packed(held[:, position] == letters[:, None])
        return found

    exact = np.repeat(packed(np.ones((1, len(held)), bool)), len(asked), 0)
    replaced, inserted, here = np.zeros_like(exact), np.zeros_like(exact), index(0)
    for p in range(size):
        after = index(p + 1)
        same = here[asked[:, p]]
        inserted = (inserted | exact) & after[asked[:, p]]
        replaced = (replaced & same) | (exact & ~same)
        exact &= same
        here = after
    longer = packed((held[:, size] != 0)[None])
    hits = (replaced & ~longer) | ((inserted | exact) & longer)
    rows, lane = np.nonzero(hits)
    at, bit = np.nonzero(np.unpackbits(hits[rows, lane].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[at], lane[at] * 64 + bit


def _compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Near pairs within the groups of ``rows``, all of one size, seen from either word."""
    size = int(rows["size"].iloc[0])
    letters = np.array([w.encode("latin-1") for w in rows["word"]], f"S{size + 1}").view(np.uint8).reshape(-1, size + 1)
    asked, held = np.flatnonzero(rows["asked"]), np.flatnonzero(rows["held"])
    group, first = rows["group"].to_numpy(), rows["first"].to_numpy(bool)
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    for a in range(0, len(asked), BLOCK):
        for h in range(0, len(held), BLOCK):
            i, j = one_apart(letters[asked[a:a + BLOCK], :size], letters[held[h:h + BLOCK]])
            i, j = asked[a + i], held[h + j]
            # Words that share both halves have met by their first ones.
            once = first[i] | (letters[i, :size // 2] != letters[j, :size // 2]).any(1)
            keep = (group[i] == group[j]) & once
            i, j = i[keep], j[keep]
            back = letters[j, size] != 0  # a longer word is never asked for here
            i, j = np.r_[i, j[back]], np.r_[j, i[back]]
            if len(i):
                yield pd.DataFrame({"word": word[i], "near": word[j], "near_n": n[j]})


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compares sorted rows: small groups of one size together, up to ``BLOCK`` rows, larger ones alone."""
    keys, rest = ["size", "first", "half", "cell"], pd.DataFrame()
    for batch in chain(batches, [None]):
        rows = pd.concat([rest, batch], ignore_index=True) if len(rest) else batch
        if rows is None or not len(rows):
            continue
        starts = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        rows["group"] = np.cumsum(starts)
        bounds = np.r_[np.flatnonzero(starts), len(rows)]
        if batch is not None:  # the last group may go on in the next batch
            rest, bounds = rows.iloc[bounds[-2]:].drop(columns="group"), bounds[:-1]
        sizes, begin = rows["size"].to_numpy(), 0
        for end, following in zip(bounds[1:], [*bounds[2:], None]):
            if following is None or following - begin > BLOCK or sizes[end] != sizes[begin]:
                yield from _compare(rows.iloc[begin:end])
                begin = end


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two near words of ``counts`` (word, n), in both directions."""
    rows = by_halves(counts)
    keys = ["size", "first", "half", "cell"]
    # A fixed number of tasks: there is much to compute on few bytes.
    tasks = max(1, 4 * counts.count() // TASK_ROWS)
    return (rows.repartition(tasks, *keys).sortWithinPartitions(*keys)
            .mapInPandas(_search, "word string, near string, near_n long"))


def roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): the last word that the links ``forms`` (word, form) lead to. Each pass doubles their reach."""
    links = stored(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(onward, "root", "left")
        if further.where("next IS NOT NULL").isEmpty():
            return links
        links = stored(spark, further.select("word", F.coalesce("next", "root").alias("root")), "forms")


def group_variants(spark: SparkSession, counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of ``counts`` (word, n) that occurs ``min_count`` times.

    ``form`` is the word's most common near word, if that is ``MIN_RATIO`` times as
    common; ``root`` the last form of its form, or the word itself."""
    send_library(spark)
    counts = stored(spark, counts.where(F.col("n") >= min_count), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    common = -F.col("best.minus_n") >= MIN_RATIO * F.col("n")
    words = stored(spark, counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.minus_n")).alias("form_n")), "variants")
    return words.join(roots(spark, words.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
