"""Made-up words for test texts."""

from __future__ import annotations

import random


def words(seed: int, count: int) -> list[str]:
    choose = random.Random(seed)
    return ["".join(choose.choice("abcdefghilmnoprstu") for _ in range(choose.randrange(2, 9))) for _ in range(count)]
