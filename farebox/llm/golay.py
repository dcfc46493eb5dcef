"""The binary Golay code of length 23, built from its generator polynomial.

Its codewords lie so that every 23-bit word is within 3 bits of exactly one."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
LENGTH, CHECKS = 23, 11


def remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECKS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECKS)
    return word


@lru_cache(maxsize=1)
def tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of each byte value at each byte's place, and the errors to undo for each remainder.

    A remainder has one error pattern of up to 3 bits; where that has 3, five
    patterns of 4 bits lead to the next codewords. Unused places hold -1."""
    bits = [remainder(1 << k) for k in range(LENGTH)]
    of_byte = np.zeros((3, 256), np.int64)
    for place in range(3):
        for value in range(256):
            for k in range(8):
                if value >> k & 1 and 8 * place + k < LENGTH:
                    of_byte[place, value] ^= bits[8 * place + k]
    errors: list[list[int]] = [[] for _ in range(1 << CHECKS)]
    for weight in range(5):
        for places in combinations(range(LENGTH), weight):
            r = 0
            for k in places:
                r ^= bits[k]
            if weight < 4 or errors[r][0].bit_count() == 3:
                errors[r].append(sum(1 << k for k in places))
    return of_byte, np.array([e + [-1] * (6 - len(e)) for e in errors], np.int64)


def indices(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word the 12-bit indices of its nearby codewords, one or six; -1 elsewhere.

    Two words that differ in at most one bit share an index."""
    of_byte, errors = tables()
    r = of_byte[0][words & 255] ^ of_byte[1][words >> 8 & 255] ^ of_byte[2][words >> 16 & 255]
    undo = errors[r]
    return np.where(undo < 0, -1, (words[:, None] ^ undo) >> CHECKS)
