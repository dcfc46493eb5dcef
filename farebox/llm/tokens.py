"""Byte-level BPE ids of whole texts, with a cache of the words seen."""

from __future__ import annotations

import base64
import re
import string
from array import array
from functools import lru_cache

import tiktoken

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space followed by a space: there a word's ids can depend on the word before.
SPACES = [chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
MARKS = string.punctuation


class ByteBpe(dict):
    """Maps a word after a space to its ids as little-endian 32-bit bytes.

    The cache is emptied at ``max_words``; only speed depends on it."""

    def __init__(self, path: str, max_words: int = 300_000):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.max_words = max_words
        self.marks = lru_cache(maxsize=10_000)(self.plain)

    def plain(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        """The ids of a new word; marks after letters and lines after a break are tokens of their own."""
        before, _, after = word.partition("\n")
        if before and after and not before[-1].isspace() and not after[0].isspace():
            return self[before] + self.plain("\n") + self.plain(after)
        letters = word.rstrip(MARKS)
        split = letters != word and letters.isalpha()
        ids = self[letters] + self.marks(word[len(letters):]) if split else self.plain(" " + word)
        if len(self) >= self.max_words:
            self.clear()
        self[word] = ids
        return ids

    def ids_with(self, text: str, markers: dict[str, int]) -> bytes:
        """As ``ids``, but each of the ``markers`` in the text becomes its one id."""
        if not any(marker in text for marker in markers):
            return self.ids(text)
        parts = re.split(f"({'|'.join(map(re.escape, markers))})", text)
        return b"".join(array("I", [markers[p]]).tobytes() if p in markers else self.ids(p) for p in parts if p)

    def ids(self, text: str) -> bytes:
        if any(c in text and c + " " in text for c in SPACES):
            return self.plain(text)
        first, *words = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each worker process and vocabulary file."""
    return ByteBpe(path)
