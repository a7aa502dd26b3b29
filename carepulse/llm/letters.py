"""Letters and letter trigrams of a text as small integers.

Letters of any script fall into 127 slots: a-z have one each, all other
letters share the rest by hash. Slot 0 stands for everything that is no
letter. A trigram is one integer below 2**21.
"""

from __future__ import annotations

import numpy as np

SLOT_BITS = 7
SLOTS = 1 << SLOT_BITS
TRIGRAMS = 1 << (3 * SLOT_BITS)
_LATIN = 26


def _slot_table() -> np.ndarray:
    table = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        if chr(point).isalpha():
            table[point] = 1 + _LATIN + (point * 2654435761 >> 12) % (SLOTS - 1 - _LATIN)
    table[ord("a") : ord("z") + 1] = np.arange(1, _LATIN + 1)
    return table


# Slot of every Unicode code point. A plain variable travels with the functions
# that use it, so executors neither need this module nor build the table again.
SLOT_TABLE = _slot_table()


def letter_slots(text: str) -> np.ndarray:
    """Slots of the lower-cased text, one per code point."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return SLOT_TABLE[points]


def letter_trigrams(text: str) -> np.ndarray:
    """Codes of all trigrams around a letter; a neighbour that is no letter counts as slot 0."""
    slots = np.zeros(len(text) + 2, np.int32)
    found = letter_slots(text)
    if len(found) != len(text):  # lower-casing can lengthen a text
        slots = np.zeros(len(found) + 2, np.int32)
    slots[1:-1] = found
    codes = (slots[:-2] << (2 * SLOT_BITS)) | (slots[1:-1] << SLOT_BITS) | slots[2:]
    return codes[found != 0]
