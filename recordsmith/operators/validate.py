"""Record-level checks: required keys before keying, k of n key specs after normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.operators.catalog import RulePack


def missing_required(pack: RulePack) -> Column:
    """Required keys absent from the parsed object, in position order.

    A key counts as present whatever its value (null, empty, array, object);
    names match exactly. NULL when the value is not a strict JSON object.
    """
    cols = pack.cols
    names = pack.required
    if not names:
        return F.when(F.col("_object"), F.array().cast("array<string>"))
    listed = F.array(*[F.when(cols.type(n).isNull(), F.lit(n)) for n in names])
    return F.when(F.col("_object"), F.filter(listed, lambda x: x.isNotNull()))


def has_required(pack: RulePack) -> Column:
    """True when the value is a strict JSON object holding every required key."""
    return F.coalesce(F.size(missing_required(pack)) == 0, F.lit(False))


def key_spec_count(pack: RulePack) -> Column:
    """How many key specs resolved to a value (any text, including '0')."""
    n = F.lit(0)
    for name in pack.key_specs:
        n = n + pack.cols.norm(name).isNotNull().cast("int")
    return n.cast("int")


def has_key_specs(pack: RulePack) -> Column:
    """True when at least ``pack.min_key_specs`` key specs resolved."""
    return key_spec_count(pack) >= F.lit(pack.min_key_specs)
