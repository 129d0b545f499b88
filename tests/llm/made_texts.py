"""Texts made up for the tests."""

from __future__ import annotations

import random


def sentence(seed: int, size: int, choices: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(choices)}" for _ in range(size))
