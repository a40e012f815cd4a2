"""What holds at a given time, from values that each hold for a period.

A running minimum cannot be taken back when a value ends, and comparing every
time with every period would pair up all rows of a group. Time is therefore
cut into blocks of 1, 2, 4, ... seconds: a period is the union of a few blocks
(at most two of each size), and a time lies in exactly one block of each size.
The lowest value at a time is the lowest of those of its blocks, which is an
aggregation and an equality join, spread over tasks by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.operators.sequence import running_total

LARGEST = 34
END_OF_TIME = 1 << LARGEST  # seconds; later than any time of ten digits


def _block(time: Column, size: Column) -> Column:
    return F.call_function("shiftright", time, size)


def covering_blocks(start: Column, end: Column) -> Column:
    """The fewest blocks ``(size, block)`` whose union is ``start <= t < end``; a block lasts ``2^size`` seconds."""
    def of_size(size: Column) -> Column:
        first = _block(start + F.call_function("shiftleft", F.lit(1).cast("long"), size) - 1, size)
        last = _block(end, size)
        # What a block of twice the size cannot cover sticks out at an odd place.
        return F.array(F.when((first < last) & (first % 2 == 1), F.struct(size.alias("size"), first.alias("block"))),
                       F.when((first < last) & (last % 2 == 1), F.struct(size.alias("size"), (last - 1).alias("block"))))

    blocks = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LARGEST)), of_size))
    return F.filter(blocks, lambda b: b.isNotNull())


def lowest_holding(periods: DataFrame, group: str, value: str) -> DataFrame:
    """``group, t, lowest, n_holding`` at every time ``t`` at which a value of the group begins or ends.

    ``periods`` has whole seconds ``start`` (from 0) and ``end`` (excluded; null:
    for good). ``lowest`` is null while nothing holds. A group's times are
    counted in hourly buckets, so that a large group is spread over tasks.
    """
    steps = (periods.select(group, F.inline(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("n_holding")),
                                                    F.struct(F.col("end").alias("t"), F.lit(-1).alias("n_holding")))))
             .filter(F.col("t").isNotNull()).groupBy(group, "t").agg(F.sum("n_holding").alias("n_holding")))
    counted = running_total(steps, group, ["t"], F.floor(F.col("t") / 3600), "n_holding")
    until = F.coalesce(F.col("end"), F.lit(END_OF_TIME))
    lowest = (periods.select(group, value, F.inline(covering_blocks(F.col("start"), until)))
              .groupBy(group, "size", "block").agg(F.min(value).alias("lowest")))
    sizes = F.transform(F.sequence(F.lit(0), F.lit(LARGEST)), lambda s: F.struct(s.alias("size"), _block(F.col("t"), s).alias("block")))
    found = (steps.select(group, "t", F.inline(sizes)).join(lowest, [group, "size", "block"])
             .groupBy(group, "t").agg(F.min("lowest").alias("lowest")))
    return counted.join(found, [group, "t"], "left").select(group, "t", "lowest", "n_holding")
