"""Masks for identifiers and names that keep equal values equal, different ones different, and their format.

Every letter becomes another letter of its script and case, every digit another digit; all else stays.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256, shake_256

ROUNDS = 4


@cache
def _alphabet(character: str) -> str:
    """The letters or digits that may take the character's place; empty if it is neither."""
    if not (character.isalpha() or character.isdecimal()):
        return ""
    kind = lambda c: (c.isalpha(), c.isdecimal(), c.isupper(), c.islower())
    first = ord(character) & ~127
    return "".join(c for c in map(chr, range(first, first + 128)) if kind(c) == kind(character))


def mask(value: str, secret: bytes) -> str:
    """``value`` with its letters and digits replaced under ``secret``.

    Each half of them is shifted by a digest of the other half, in turns (a Feistel network), so the mask can be
    undone with the secret only and no two values get the same one. Spaces and marks do not change the digests.
    """
    places = [i for i, c in enumerate(value) if _alphabet(c)]
    middle = len(places) // 2
    out, halves = list(value), (places[:middle], places[middle:])
    key = sha256(secret).digest()
    for turn in range(ROUNDS):
        own, other = halves[turn % 2], halves[1 - turn % 2]
        shifts = shake_256(key + bytes([turn]) + "".join(out[i] for i in other).encode()).digest(2 * len(own))
        for n, i in enumerate(own):
            letters = _alphabet(out[i])
            out[i] = letters[(letters.index(out[i]) + int.from_bytes(shifts[2 * n : 2 * n + 2])) % len(letters)]
    return "".join(out)
