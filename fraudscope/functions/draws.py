"""Seeded pseudo-random draws computed from row content.

A draw depends only on the seed, a tag naming its purpose and the row's key
columns, never on partitioning or task order, so a re-run or a retried task
gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudscope.functions.columns import col_

_TWO_POW_53 = float(2**53)


def hash_key(seed: int, tag: str, *cols: str | Column) -> Column:
    """A 64-bit hash of seed, tag and the columns; the sort key of seeded shuffles."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col_(c) for c in cols])


def uniform01(seed: int, tag: str, *cols: str | Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of the row hash."""
    h = hash_key(seed, tag, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, tag: str, low: int, high: int, *cols: str | Column) -> Column:
    """A uniform integer in [low, high] inclusive."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform01(seed, tag, *cols) * F.lit(span))).cast("int")


def uniform_choice(seed: int, tag: str, values, *cols: str | Column) -> Column:
    """One of ``values`` with equal probability."""
    idx = uniform_int(seed, tag, 0, len(values) - 1, *cols)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)
