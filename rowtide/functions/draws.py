"""Deterministic random values derived from a row key and a seed, reproducible across clusters and retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_STEPS = 2**53


def random_integer(
    key: Column | str, seed: int, salt: str, low: int, high: int
) -> Column:
    """Return a uniform random integer in ``[low, high]``. Different salts produce independent values."""
    return (
        F.pmod(F.xxhash64(F.lit(salt), F.lit(seed), key), F.lit(high - low + 1)) + low
    )


def random_fraction(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform random double in ``[0, 1)``."""
    return random_integer(key, seed, salt, 0, _DOUBLE_STEPS - 1) / _DOUBLE_STEPS


def random_word(
    key: Column | str, seed: int, salt: str, words: Sequence[str]
) -> Column:
    """Return a random element of ``words``. The words must not contain spaces."""
    index = random_integer(key, seed, salt, 1, len(words)).cast("int")
    return F.element_at(F.split(F.lit(" ".join(words)), " "), index)
