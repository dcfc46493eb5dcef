"""Packing documents into training sequences by multiway differencing.

Each task packs the documents of its own input split, so nothing is shuffled.
Full windows are cut from long documents first. The remainders of a block go
into as many windows as they fill, by Karmarkar-Karp differencing: the two
partial partitions with the largest imbalance are merged, the fullest window of
one with the emptiest of the other, until one near-equal partition is left.
What then exceeds a window's capacity is cut off; it tops up windows with room
and the rest opens new windows.

Null and empty texts are one end-of-document token. A null ``doc_id`` stays null.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.rows import field, send_library
from farebox.llm.tokens import byte_bpe

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, sequence_tokens long")
ID_BYTES = 4


def near_equal(lengths: list[int], windows: int) -> list[list[int]]:
    """Items (by index) dealt to ``windows`` windows of near-equal total length."""
    # A partial partition: its used windows as (total, items), fullest first; the others are empty.
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, i, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        alone = windows - len(b)  # so many of a's fullest windows meet an empty one
        merged = a[:alone] + b[:windows - len(a)]
        merged += [(a[k][0] + b[windows - 1 - k][0], a[k][1] + b[windows - 1 - k][1]) for k in range(alone, len(a))]
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], i, merged))
    return [items for _, items in heap[0][2]] if heap else []


def whole_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """As ``near_equal``, uncut: the number of windows rises until none exceeds ``capacity``."""
    if max(lengths, default=0) > capacity:
        raise ValueError("an item is longer than the capacity")
    windows = max(1, -(-sum(lengths) // capacity))
    while max(sum(lengths[i] for i in w) for w in near_equal(lengths, windows) or [[]]) > capacity:
        windows += 1
    return near_equal(lengths, windows)


class Packer:
    """Packs pieces (document, start, ids as bytes) of one task; ``rows`` gathers the result."""

    def __init__(self, first_id: int, capacity: int, block: int):
        self.next_id, self.capacity, self.block = first_id, capacity, block
        self.rest: list[tuple] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        total, offset = sum(len(p[3]) for p in pieces) // ID_BYTES, 0
        for doc, tokens, start, ids in pieces:
            n = len(ids) // ID_BYTES
            self.rows.append((doc, start, n, ids, tokens, self.next_id, offset, total))
            offset += n
        self.next_id += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        tokens, window = len(ids) // ID_BYTES, self.capacity * ID_BYTES
        full = len(ids) // window * window
        for at in range(0, full, window):
            self.emit([(doc, tokens, at // ID_BYTES, ids[at:at + window])])
        if full < len(ids):
            self.rest.append((doc, tokens, full // ID_BYTES, ids[full:]))
            if len(self.rest) >= self.block:
                self.level()

    def level(self) -> None:
        """Deal the remainders to the windows that they fill; what is left over waits."""
        lengths = [len(p[3]) // ID_BYTES for p in self.rest]
        windows = sum(lengths) // self.capacity
        if not windows:
            return
        short, spare = [], []
        for items in near_equal(lengths, windows):
            pieces, room = [], self.capacity
            for p in (self.rest[i] for i in items):
                taken, left = cut(p, room)
                pieces += taken
                spare += left
                room -= sum(len(t[3]) for t in taken) // ID_BYTES
            short.append((room, pieces))
        for room, pieces in short:
            while room:
                taken, left = cut(spare.pop(), room)
                pieces += taken
                spare += left
                room -= len(taken[0][3]) // ID_BYTES
            self.emit(pieces)
        self.rest = spare

    def close(self) -> None:
        """The last tokens exceed the full windows: they open shorter ones, of lengths that need no padding."""
        self.level()
        left = sum(len(p[3]) for p in self.rest) // ID_BYTES
        while left:
            room, pieces = 1 << (left.bit_length() - 1), []
            left -= room
            while room:
                taken, after = cut(self.rest.pop(), room)
                pieces += taken
                self.rest += after
                room -= len(taken[0][3]) // ID_BYTES
            self.emit(pieces)


def cut(piece: tuple, room: int) -> tuple[list[tuple], list[tuple]]:
    """The part of a piece that fits into ``room`` tokens, and the part after it."""
    doc, tokens, start, ids = piece
    at = room * ID_BYTES
    return ([(doc, tokens, start, ids[:at])] if at else [],
            [(doc, tokens, start + room, ids[at:])] if at < len(ids) else [])


def pack(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 0, block: int = 512,
         markers: dict[str, int] | None = None) -> DataFrame:
    """One row for each piece of a document in a sequence, with its token ids.

    ``ids`` holds them as little-endian 32-bit integers, ``length`` of them; a
    sequence is its pieces' ids joined in the order of ``offset``.
    ``vocabulary``: a byte-level BPE rank file. Every document ends with
    ``end_id``. ``block``: documents whose remainders are packed together.
    ``markers``: strings that become one id each; without them they are plain text."""
    send_library(docs.sparkSession)
    end = end_id.to_bytes(ID_BYTES, "little")
    columns = [c.split()[0] for c in PIECES.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = byte_bpe(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 36, capacity, block)

        def table() -> pd.DataFrame:
            rows, packer.rows = packer.rows, []
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc, text in zip(batch["doc_id"].array, batch["text"]):
                packer.add(None if pd.isna(doc) else int(doc), bpe.ids_with(text, markers or {}) + end)
            yield table()
        packer.close()
        yield table()

    texts = docs.select(field("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(field("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInPandas(run, PIECES)
