"""Finding and masking secrets: known formats, and literals assigned to sensitive names.

Three patterns find credentials of known shape. An assignment lexer then reads
what looks like source code or configuration (``name = "value"``, ``name: value``,
``"name": "value"``, ``NAME=value``), carries constants through names
(``key = "..."`` then ``api_secret = key``) and scores each literal by the names
that it reaches and by how random it looks.

Null and empty texts hold no secret.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.rows import field, packed, send_library, unpacked

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_ASSIGNED = 8

#: One assignment: a dotted or quoted name, a sign, and a quoted string or the start of a bare
#: word, which may hold or begin an assignment itself (``log: db_pwd=...``).
PAIR = re.compile(r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|[:=])[ \t]*"""
                  r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|(?=[^\s"',;(){}\[\]<>]))""", re.ASCII)
BARE = re.compile(r"""[^\s"',;(){}\[\]<>]+""", re.ASCII)
NAME = re.compile(r"[A-Za-z_][\w.]*+", re.ASCII)
#: What a sensitive name's parts weigh; a literal needs a score of 1.
WEIGHTS = {"password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8,
           "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "private": 0.5, "access": 0.4, "auth": 0.5,
           "api": 0.4, "key": 0.4, "signing": 0.4, "encryption": 0.4, "client": 0.1}
#: Values that stand for a secret without being one.
PLACEHOLDERS = re.compile(r"(?i)(?:\$\{.*|<.*>|x+|\*+|none|null|true|false|changeme|example.*|your[_-].*|env\..*)\Z")
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    return sum(WEIGHTS.get(part.lower(), 0.0) for part in PARTS.findall(name))


def randomness(counts: Counter[str]) -> float:
    """From 0 to 0.5 for a value with so many of each character: their entropy, more for digits among letters."""
    n = counts.total()
    bits = -sum(c / n * math.log2(c / n) for c in counts.values() if c)
    mixed = any(k.isdigit() for k, c in counts.items() if c) and any(k.isalpha() for k, c in counts.items() if c)
    return min(0.4, bits / 10) + 0.1 * mixed


def assigned_literals(text: str) -> Iterator[tuple[int, int]]:
    """Spans of literals whose value ends up in a sensitive name."""
    held: dict[str, tuple[int, int]] = {}  # the literal that a name holds at this point
    found = set()
    end = covered = 0  # where the last bare word and the last one found end
    rest, of = Counter(), (0, 0)  # the characters of the span ``of``; in one bare word the next is a part of it
    for m in PAIR.finditer(text):
        name, at = m[1], next((k for k in (2, 3) if m[k] is not None), None)
        if at is None:
            if m.end() >= end:
                end = BARE.match(text, m.end()).end()
            if end <= covered:
                continue  # inside a word that is a secret as a whole
            span = m.end(), end
            if NAME.fullmatch(text, m.end(), end) and (word := text[m.end():end]) in held:
                span = held[word]
        else:
            span = m.span(at)
        held[name] = span
        score = name_score(name)
        if not score or span[1] - span[0] < MIN_ASSIGNED:
            continue
        if span[1] == of[1] and span[0] >= of[0]:
            rest.subtract(text[of[0]:span[0]])
        else:
            rest = Counter(text[slice(*span)])
        of = span
        # A passphrase has spaces, but so has prose beside a name that only hints at a secret.
        if (not rest[" "] or score >= 1) and not PLACEHOLDERS.match(text, *span) and score + randomness(rest) >= 1.2:
            found.add(span)
            covered = max(covered, span[1] if at is None else 0)
    yield from sorted(found)


def spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of every secret, in order; offsets in code points."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
        found += [(a, 3, b) for a, b in assigned_literals(text)]
    return sorted(found)


def written(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts by kind, ``spans`` and a digest of those of known formats."""
    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for t in texts:
            found = spans(t)
            base = [x for x in found if x[1] < 3]
            out.append((*(sum(x[1] == k for x in base) for k in range(3)),
                        hashlib.sha256(written(base).encode()).hexdigest(), written(found)))
        return pd.DataFrame(out, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    send_library(docs.sparkSession)
    d = packed(docs, found=find(F.coalesce(field(text).cast("string"), F.lit(""))))
    return unpacked(d, docs.columns, **{c: F.col("found")[c] for c in
                                        ("n_assign", "n_access", "n_hex", "base_sha256", "spans")})


def masked(text: str | None, mask: str = "<SECRET>") -> str | None:
    """``text`` with every secret, overlapping ones together, replaced by ``mask``."""
    if not text or not (found := spans(text)):
        return text
    out, upto = [], 0
    for start, _, end in found:
        if start >= upto:
            out += [text[upto:start], mask]
        upto = max(upto, end)
    return "".join([*out, text[upto:]])


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets in ``text`` masked; ``n_chars``, if there, is counted anew where that changed a text."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(masked, na_action="ignore")

    send_library(docs.sparkSession)
    out = packed(docs, masked=mask(field("text").cast("string")))
    now = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        before = F.col("row.n_chars")
        now["n_chars"] = F.when(F.col("masked") != F.col("row.text"), F.length("masked").cast(
            docs.schema["n_chars"].dataType)).otherwise(before)
    return out.select(*[now.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
