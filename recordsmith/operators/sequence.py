"""Skew-safe per-key ordering operators: previous row within a key, and top-k per group.

A window partitioned only by a product key sends every row of that key to one
task; one product can hold a large share of the feed, so these operators
split each key into buckets first and repair the bucket boundaries from a
small per-bucket summary:

* ``with_previous``: rows are windowed per (key, bucket); the first row of a
  bucket takes its predecessor from the last row of the key's previous
  non-empty bucket, found by a window over the (key, bucket) summary, which
  has one row per bucket.
* ``top_k_per_group``: candidates are ranked per (group, salt), keeping k per
  salt, then ranked again per group over at most ``salts * k`` candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value in the previous row of the same key.

    Rows are ordered by ``order`` (which must be unique within a key and
    non-null); ``bucket`` must be non-decreasing along that order (for example
    the hour of a timestamp that leads the order). The first row of a key gets
    NULLs.
    """
    b = "_bucket"
    staged = df.withColumn(b, bucket)
    w = Window.partitionBy(key, b).orderBy(*order)
    in_bucket = staged.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in carry}) \
        .withColumn("_first_in_bucket", F.row_number().over(w) == 1)
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = (staged.groupBy(key, b)
               .agg(F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), order_struct).alias("_last")))
    wb = Window.partitionBy(key).orderBy(b)
    boundary = (summary.withColumn("_prev_last", F.lag("_last").over(wb))
                .select(key, b, "_prev_last"))
    joined = in_bucket.join(boundary, [key, b], "left")
    fixed = {f"{prefix}{c}": F.when(F.col("_first_in_bucket"), F.col("_prev_last")[c])
             .otherwise(F.col(f"{prefix}{c}")) for c in carry}
    return joined.withColumns(fixed).drop(b, "_first_in_bucket", "_prev_last")


def running_total(df: DataFrame, key: str, order: Sequence[str], bucket: Column, value: str) -> DataFrame:
    """Replace ``value`` by its running total within the key; ``order`` and ``bucket`` as in :func:`with_previous`."""
    b, before = "_bucket", "_before"
    staged = df.withColumn(b, bucket)
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (staged.groupBy(key, b).agg(F.sum(value).alias("_total"))
               .select(key, b, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(before)))
    so_far = Window.partitionBy(key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (staged.withColumn(value, F.sum(value).over(so_far)).join(offsets, [key, b])
            .withColumn(value, F.col(value) + F.col(before)).drop(b, before))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salts: int = 64, salt: Column | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (which must be a total order).

    Adds ``rank`` (1 to k). The group is split by ``salt`` (default: a hash of
    the row's other columns) so that no task ranks a whole large group.
    """
    others = [F.col(c) for c in df.columns if c not in group]
    salt_col = salt if salt is not None else F.pmod(F.xxhash64(*others), F.lit(salts))
    staged = df.withColumn("_salt", salt_col)
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = staged.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
            .drop("_salt", "_r1"))
