"""Chat formatting that is proved by reading it back.

A turn is rendered between control strings and parsed again. Where the parser
doesn't return the very text, its control strings and escapes are escaped and
the turn is rendered anew, so any content survives and none can forge a turn.

A conversation is stored as one segment for each turn, in order, with the span
of the text that training takes its loss from. Turns are ordered by ``turn``,
then role and text, nulls first. Null texts and roles are empty; rows with a
null ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.rows import field, send_library

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that a tokenizer or a template may take for control tokens.
CONTROLS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))
TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """A backslash breaks every control string; those in the text are doubled."""
    return CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of formatted text; raises ValueError if it isn't well formed."""
    turns, at = [], 0
    while at < len(formatted):
        m = TURN.match(formatted, at)
        if not m or CONTROL.search(m[2]):
            raise ValueError(f"no turn at character {at}")
        turns.append((unquote(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The turn as a segment, and the span of its text there."""
    head = OPEN + quote(role, safe=" ") + "\n"
    for content in (text, escape(text)):
        segment = head + content + CLOSE
        try:
            if parse(segment) == [(role, text)]:
                return segment, len(head), len(head) + len(content)
        except ValueError:
            pass
    raise ValueError("the turn can't be rendered")


def format_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, segment, loss_start, loss_end): spans are null where no loss is taken."""
    @F.pandas_udf("segment string, loss_start int, loss_end int")
    def segments(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        found = [(s, a, b) if role == LEARNED_ROLE else (s, None, None)
                 for role, text in zip(roles, texts) for s, a, b in [render(role, text)]]
        return pd.DataFrame(found, columns=["segment", "loss_start", "loss_end"]).astype(
            {"loss_start": "Int32", "loss_end": "Int32"})

    send_library(conversations.sparkSession)
    rows = conversations.select(
        field("conv_id").alias("conv_id"), field("turn").alias("turn"),
        *[F.coalesce(field(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    made = rows.withColumn("made", segments("role", "text"))
    return made.select(*rows.columns, *[F.col("made")[c].alias(c) for c in ("segment", "loss_start", "loss_end")])


def read_back(formatted: DataFrame) -> DataFrame:
    """What the stored segments hold, a row for each conversation.

    Digests are fed turn by turn in sorted order, so no conversation is held whole."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, open_row = None, None

        def closed() -> tuple:
            return (*open_row[:2], open_row[2].hexdigest(), open_row[3], open_row[4].hexdigest(), open_row[5])

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            done = []
            for conv, segment, start, end in zip(batch["conv_id"].array, batch["segment"],
                                                 batch["loss_start"].array, batch["loss_end"].array):
                key = None if pd.isna(conv) else conv
                if open_row is None or key != now:
                    if open_row is not None:
                        done.append(closed())
                    now, open_row = key, [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(segment):
                    open_row[1] += 1
                    open_row[2].update(f"{role}\n{text}\n".encode())
                if not pd.isna(start):
                    learned = unescape(segment[int(start):int(end)])
                    open_row[3] += len(learned)
                    open_row[4].update(learned.encode())
                open_row[5] += len(segment)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": batch["conv_id"].dtype if not batch[
                "conv_id"].isna().any() else object})
        if open_row is not None:
            yield pd.DataFrame([closed()], columns=names)

    ordered = (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
               .select("conv_id", "segment", "loss_start", "loss_end"))
    id_type = formatted.schema["conv_id"].dataType.simpleString()
    return ordered.mapInPandas(run, f"conv_id {id_type}, n_turns long, turns_sha256 string, "
                                    "loss_chars long, loss_sha256 string, formatted_chars long")
