"""Made-up prose for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int, vocabulary: int = 4000) -> str:
    """Made-up words in a repeatable random order."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def word(k: int) -> str:
        pick = random.Random(k)
        return "".join(pick.choice(letters) for _ in range(pick.randint(2, 9)))

    return " ".join(word(rng.randrange(vocabulary)) for _ in range(words))
