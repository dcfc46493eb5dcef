"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases: each is the shortest run of words that
is not yet in the text's dictionary. Texts that compress well together share
phrases. The phrases are hashed and the smallest hashes kept, from which
the likeness of two texts' phrase sets is estimated.

Null texts and texts without words have no phrases and an empty fingerprint; they are alike
each other (1) and unlike any other text (0).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from farebox.llm.rows import field, packed, send_library, unpacked


def phrases(text: str) -> set[str]:
    """The dictionary after one pass over the words."""
    seen: set[str] = set()
    phrase = ""
    for word in text.split():
        phrase = f"{phrase} {word}" if phrase else word
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    return seen


def signature(text: str, size: int) -> np.ndarray:
    """The ``size`` smallest hashes of the phrases, in order."""
    found = phrases(text)
    hashes = np.fromiter(map(xxh32_intdigest, found), np.uint32, len(found))
    return np.unique(np.partition(hashes, size)[:size] if len(hashes) > size else hashes)


def likeness(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """Estimated share of common phrases: those among the smallest hashes of both together."""
    union = np.union1d(a, b)[:size]
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union)


def fingerprints(df: DataFrame, texts: Mapping[str, str], near: Mapping[str, tuple[str, str]] | None = None,
                 size: int = 64) -> DataFrame:
    """``df`` with a fingerprint for each column of ``texts`` (text column: its name), and in
    each column of ``near`` the likeness of two text columns."""
    near = near or {}
    used = list(dict.fromkeys([*texts, *(c for pair in near.values() for c in pair)]))
    schema = ", ".join([*(f"`{c}` string" for c in texts.values()), *(f"`{c}` double" for c in near)])

    @F.pandas_udf(schema)
    def compare(*columns: pd.Series) -> pd.DataFrame:
        known: dict[str, np.ndarray] = {}  # a text that occurs again in a batch is parsed once

        def of(text: str) -> np.ndarray:
            if text not in known:
                known[text] = signature(text, size)
            return known[text]

        found = {c: [of(t) for t in series] for c, series in zip(used, columns)}
        out = {name: [s.astype(">u4").tobytes().hex() for s in found[c]] for c, name in texts.items()}
        out |= {name: [likeness(a, b, size) for a, b in zip(found[x], found[y])] for name, (x, y) in near.items()}
        return pd.DataFrame(out)

    send_library(df.sparkSession)
    d = packed(df, found=compare(*[F.coalesce(field(c).cast("string"), F.lit("")) for c in used]))
    return unpacked(d, df.columns, **{c: F.col("found")[c] for c in [*texts.values(), *near]})
