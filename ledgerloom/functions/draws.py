"""Seeded, partition-independent random draws.

``rand(seed)`` depends on partitioning. These draws hash (seed, key, purpose)
with MD5 and take the first eight hex digits, so a value depends only on its
inputs and is the same at any partition count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_u32(seed, *parts) -> Column:
    """Integer in [0, 2^32) from md5(seed|part|...)."""
    pieces = [F.lit(str(seed))] + [p if isinstance(p, Column) else F.lit(str(p)) for p in parts]
    h = F.md5(F.concat_ws("|", *[x.cast("string") for x in pieces]))
    return F.conv(F.substring(h, 1, 8), 16, 10).cast("long")


def uniform(seed, *parts) -> Column:
    """Double in [0, 1)."""
    return draw_u32(seed, *parts) / F.lit(4294967296.0)


def pick(seed, options: list, *parts) -> Column:
    """One of a fixed list of literal options."""
    arr = F.array(*[F.lit(o) for o in options])
    return F.element_at(arr, (F.pmod(draw_u32(seed, *parts), F.lit(len(options))) + 1).cast("int"))


def between(seed, lo, hi, *parts) -> Column:
    """Integer in [lo, hi]."""
    return (F.lit(lo) + F.pmod(draw_u32(seed, *parts), F.lit(hi - lo + 1))).cast("int")
