"""Main-text extraction: a recurrent labeller reads all blocks of a page.

Each leaf block is a vector of its tag path, its hashed words and its shape. A
bidirectional LSTM classifies every block with the whole page as context, so a
plain paragraph is judged by what surrounds it.

The labeller is trained on pages laid out for the purpose: sentences of a
bounded sample of the given pages are put into articles and, under their usual
tags and names, into menus, adverts, notices, forms, comments and the like.

Null and empty pages, and pages without main text, give an empty text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import labeller
from farebox.llm.markup import Block, blocks
from farebox.llm.rows import field, hashed_sample, packed, send_library, unpacked

PATH_SIZE, WORD_SIZE = 128, 32
MARK = "\ue000"  # stands before main text while training pages are made

#: Names under which main text and everything else is found; a name stands for a tag, a class or an id.
MAIN = ["article", "main", "content", "post", "entry content", "article body", "story", "main content", "text"]
AROUND = {
    "nav": ["nav", "menu", "navigation", "navbar", "breadcrumb", "topnav"],
    "header": ["header", "masthead", "site header", "top bar", "banner"],
    "footer": ["footer", "site footer", "copyright", "bottom", "legal"],
    "aside": ["aside", "sidebar", "related", "widget", "recommended", "trending", "tags", "author box"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner ad"],
    "notice": ["cookie", "cookie notice", "consent", "notice", "alert", "popup", "modal"],
    "form": ["form", "newsletter", "subscribe", "login", "search", "signup"],
    "comments": ["comments", "comment list", "comment", "responses", "disqus", "replies"],
    "share": ["share", "social", "share buttons", "toolbar"],
}
TAGS = {"article", "main", "nav", "header", "footer", "aside", "form"}
PHRASES = {
    "nav": "Home About Contact News Products Blog Shop Help", "header": "Welcome Menu Search Sign in Language",
    "footer": "© 2024 All rights reserved. Privacy Terms Imprint Contact", "aside": "Related articles Most read Popular",
    "ad": "Advertisement Buy now Sale Sponsored", "notice": "We use cookies. Accept Reject Settings",
    "form": "Email Name Password Subscribe Submit Send", "comments": "Comments Reply says: Report Like",
    "share": "Share Tweet Print Email Copy link"}


@lru_cache(maxsize=10_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(PATH_SIZE, np.float32)
    out[[crc32(name.encode()) % PATH_SIZE for name in path]] = 1
    return out


def vectors(page: list[Block]) -> np.ndarray:
    words = [b.text.lower().encode().split() for b in page]
    counts = np.array([len(w) for w in words])
    hashed = np.fromiter(map(crc32, chain.from_iterable(words)), np.uint32, counts.sum()) % WORD_SIZE
    at = np.repeat(np.arange(len(page)) * WORD_SIZE, counts) + hashed
    shares = np.bincount(at, minlength=len(page) * WORD_SIZE).reshape(len(page), WORD_SIZE) / counts[:, None]
    shape = [(math.log1p(n) / 5, min(b.linked / len(b.text), 1), b.text[-1] in ".!?", k / len(page), 1 / (1 + k),
              len(b.path) / 10) for k, (b, n) in enumerate(zip(page, counts.tolist()))]
    return np.concatenate([[path_vector(b.path) for b in page], shares, shape], axis=1, dtype=np.float32)


def layout(rng: np.random.Generator, sentences: list[str]) -> str:
    """One made page. Main text carries ``MARK``.

    Most pages swap the sentences' letters, as if in a language of their own, so
    that only words that sites use around their text come to mean anything."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    swapped = str.maketrans(letters, "".join(rng.permutation(list(letters)))) if rng.random() < 0.8 else {}

    def some(most: int) -> str:
        text = " ".join(sentences[k] for k in rng.integers(0, len(sentences), rng.integers(1, most + 1))).translate(swapped)
        kind = rng.random()  # some are a few words, and some end without a stop
        return (text[:rng.integers(2, 60)] if kind < 0.25 else text.rstrip(".!?") if kind < 0.5 else text).strip() or "Text"

    def wrapped(name: str, inner: str) -> str:
        words = name.split()
        if name in TAGS and rng.random() < 0.7:
            return f"<{name}>{inner}</{name}>"
        return f'<{rng.choice(["div", "section", "div"])} {rng.choice(["class", "id"])}="{"-".join(words)}">{inner}</div></section>'

    def other(kind: str) -> str:
        own = PHRASES[kind].split()
        items = [some(2) if rng.random() < 0.5 else " ".join(rng.choice(own, rng.integers(1, 4)))
                 for _ in range(rng.integers(1, 7))]
        shape = rng.integers(3) if kind not in ("nav", "share") else 0
        inner = ("<ul>" + "".join(f'<li><a href="#">{i[:60]}</a></li>' for i in items) + "</ul>" if shape == 0 else
                 "".join(f"<p>{i}</p>" for i in items) if shape == 1 else " ".join(items))
        return wrapped(str(rng.choice(AROUND[kind])), inner)

    def maybe(chance: float, *kinds: str) -> str:
        return "".join(other(k) for k in kinds if rng.random() < chance)

    def paragraph() -> str:
        text = MARK + some(int(rng.choice([3, 8, 40])))
        kind = rng.integers(12)
        if kind == 0:
            return f"<ul><li>{text}</li><li>{MARK}{some(2)}</li></ul>"
        if kind == 1:
            return f"<h2>{MARK}{some(1)}</h2><p>{text}</p>"
        if kind == 2:
            return f"<blockquote>{text}</blockquote>"
        return f"<p>{text}" + ("</p>" if kind < 10 else "")

    parts = [paragraph() + maybe(0.04, "ad", "aside", "share") for _ in range(rng.integers(0, rng.choice([4, 12, 40])))]
    if parts and rng.random() < 0.15:  # one paragraph, again and again
        parts.insert(0, f"<p>{MARK}{some(1)}</p>" * int(rng.integers(3, 40)))
    body = "".join(parts)
    title = f"<h1>{MARK}{some(1)}</h1>" if rng.random() < 0.85 else ""
    main = wrapped(str(rng.choice(MAIN)), title + body + maybe(0.12, "share", "comments", "form"))
    return ("<body>" + maybe(0.5, "notice", "header", "nav", "ad") + main
            + maybe(0.4, "comments", "aside", "form", "ad", "notice") + maybe(0.75, "footer"))


def fit(pages: DataFrame, sample_pages: int = 200, layouts: int = 800, seed: int = 3) -> labeller.Weights:
    """The labeller, trained on ``layouts`` made pages with sentences of about ``sample_pages`` pages."""
    rows = hashed_sample(pages.select("page_id", "html"), "page_id", sample_pages).where("html IS NOT NULL").collect()
    sentences = sorted({s.strip()[:300] + "." for r in rows for b in blocks(r["html"])
                        for s in b.text.split(".") if s.strip()}) or ["Text."]
    sentences = [s.replace("<", "").replace("&", "and") for s in sentences]
    rng = np.random.default_rng(seed)
    made = [page for _ in range(layouts) if (page := blocks(layout(rng, sentences)))]
    wanted = [np.array([MARK in b.text for b in page], np.float32) for page in made]
    clean = [[b._replace(text=b.text.replace(MARK, "") or "-") for b in page] for page in made]
    return labeller.train([vectors(page) for page in clean], wanted)


def main_texts(weights: labeller.Weights, pages: list[str], together: int = 64) -> list[str]:
    """The main text of each page; pages with about as many blocks are labelled together."""
    split = [blocks(p) for p in pages]
    out = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if split[k]), key=lambda k: len(split[k]))
    for at in range(0, len(order), together):
        group = order[at:at + together]
        odds = labeller.scores(weights, *labeller.padded([vectors(split[k]) for k in group]))
        for n, k in enumerate(group):
            out[k] = " ".join(b.text for b, x in zip(split[k], odds[:, n]) if x > 0)
    return out


def extract(spark: SparkSession, pages: DataFrame, weights: labeller.Weights | None = None) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` in place of ``html``."""
    send_library(spark)
    model = spark.sparkContext.broadcast(weights or fit(pages))

    @F.pandas_udf("string")
    def main_text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in parts:
            yield pd.Series(main_texts(model.value, list(html)), dtype=object)

    d = packed(pages, text=main_text(F.coalesce(field("html").cast("string"), F.lit(""))))
    others = [c for c in pages.columns if c != "html"]
    return unpacked(d, others, text=F.col("text"), n_chars=F.length("text").cast("long"))
