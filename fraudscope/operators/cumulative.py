"""Exact running sums and ranks without a single-task global window.

A window ordered over a whole table (or over one class of it) runs in one
task.  Instead, rows are cut into ordered ranges of the sort key, each range
is totalled, the small table of range totals is prefix-summed, and the window
then runs inside each range with the range's offset added.  Work per task is
bounded by the range size, not by the table or group size.

The number of ranges grows with the input so that a range holds about
``ROWS_PER_RANGE`` rows.  For running sums, the cut points are approximate
quantiles of the key over the whole input, collected to the driver (at most
``MAX_RANGES`` numbers) and looked up by a binary search of CASE nodes, so
every range, in every group, holds at most about total / ranges rows and
equal keys share a range.  For ranks over a seeded hash, the hash's top bits
are the range, at constant cost per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 1024


def ranges_for(rows: int, rows_per_range: int | None = None, max_ranges: int = MAX_RANGES) -> int:
    """A power of two number of ranges giving about ``rows_per_range`` (default ``ROWS_PER_RANGE``) rows each."""
    wanted = max(1, math.ceil(rows / (rows_per_range or ROWS_PER_RANGE)))
    return min(max_ranges, 1 << math.ceil(math.log2(wanted)))


def _count_below(k: Column, cuts: list, lo: int, hi: int) -> Column:
    """Number of the sorted cut points cuts[lo:hi] below ``k``, as a binary search of CASE nodes."""
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(F.lit(cuts[mid]) < k, _count_below(k, cuts, mid + 1, hi)).otherwise(
        _count_below(k, cuts, lo, mid)
    )


def quantile_ranges(df: DataFrame, key: str, ranges: int | None = None) -> Column:
    """Expression of the key's range index (ascending in the key), from global quantile cuts.

    One aggregate over ``df`` yields its row count and the key's quantiles;
    with ``ranges`` unset, the count decides how many of the cuts are used.
    """
    slots = ranges or MAX_RANGES
    fractions = [i / slots for i in range(1, slots)]
    stats = df.agg(F.count(F.lit(1)), F.percentile_approx(key, fractions, 10 * slots)).first()
    count, sketch = stats[0], sorted(float(c) for c in (stats[1] or []))
    if ranges is None:
        ranges = ranges_for(count)
    if ranges <= 1 or not sketch:
        return F.lit(0)
    step = slots // ranges
    cuts = [sketch[i * step - 1] for i in range(1, ranges)] if step > 1 else sketch
    return _count_below(F.col(key).cast("double"), cuts, 0, len(cuts))


def prefix_sums(
    df: DataFrame,
    groups: list[str],
    key: str,
    values: list[str],
    descending: bool = True,
    ranges: int | None = None,
) -> DataFrame:
    """Adds ``cum_<v>``: the sum of ``v`` over rows of the group whose key is at or before this row's.

    ``df`` must hold one row per (groups, key); "before" means greater keys
    when ``descending``.  ``ranges`` defaults to one per ``ROWS_PER_RANGE``
    rows of ``df``.
    """
    ranged = df.withColumn("_range", quantile_ranges(df, key, ranges))
    order_range = F.col("_range").desc() if descending else F.col("_range").asc()
    order_key = F.col(key).desc() if descending else F.col(key).asc()
    totals = ranged.groupBy(*groups, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy(order_range).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups,
        "_range",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
    )
    within = Window.partitionBy(*groups, "_range").orderBy(order_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(offsets, on=[*groups, "_range"], how="inner")
    return out.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in values],
    )


def exact_row_rank(
    df: DataFrame,
    groups: list[str],
    order: list[str | Column],
    hash_col: str,
    rows: int,
) -> DataFrame:
    """Adds ``_rank``: a 0-based position of each row within its group.

    Rows are ordered by ``order``, whose first column must be ``hash_col``, a
    uniformly distributed 64-bit hash, and ``rows`` is the size of the largest
    group (or the table).  The hash's top bits cut each group into ranges of
    about ``ROWS_PER_RANGE`` rows at constant cost per row; ranges are
    counted, the small table of counts is prefix-summed, and row numbers are
    taken inside each range.

    Copies of one row share a hash.  A hash with over ``ROWS_PER_RANGE`` rows
    gets a part of its range to itself, dealt into slots by position: its rows
    are equal, so it does not matter which of them takes which place.  All
    other rows are ordered by content alone, however the table is partitioned.
    """
    bits = int(math.log2(ranges_for(rows, max_ranges=1 << 20)))
    range_of = F.shiftright(F.col(hash_col), 64 - bits).cast("int") if bits else F.lit(0)
    ranged = df.withColumn("_range", range_of).withColumns({"_part": F.lit(0), "_slot": F.lit(0)})
    parts = [*groups, "_range", "_part", "_slot"]
    counts = ranged.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    fullest = counts.agg(F.max("_n")).first()[0] or 0
    if fullest > 2 * ROWS_PER_RANGE:
        copies = ranged.groupBy("_range", hash_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > ROWS_PER_RANGE)
        crowded = copies.groupBy("_range").agg(
            F.collect_list(hash_col).alias("_hashes"), F.ceil(F.max("_n") / ROWS_PER_RANGE).alias("_slots")
        )
        alone = F.coalesce(F.array_contains("_hashes", F.col(hash_col)), F.lit(False))
        below = F.coalesce(F.size(F.filter("_hashes", lambda h: h < F.col(hash_col))), F.lit(0))
        # Both uses of the slots below must see the same ones.
        ranged = (
            ranged.join(crowded, "_range", "left")
            .withColumn("_part", F.when(F.col("_hashes").isNull(), 0).otherwise(2 * below + alone.cast("int")))
            .withColumn("_slot", F.when(alone, F.pmod(F.monotonically_increasing_id(), F.col("_slots"))).otherwise(0).cast("int"))
            .drop("_hashes", "_slots")
            .checkpoint(eager=True)
        )
        counts = ranged.groupBy(*parts).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range", "_part", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*parts).orderBy(*order)
    out = ranged.join(offsets, on=parts, how="inner")
    return out.select(*df.columns, (F.col("_offset") + F.row_number().over(within) - 1).alias("_rank"))
