"""Spans found in texts: their column type, order and helpers shared by the scanners."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    """Part of a text by code points; ``end`` is exclusive."""
    kind: str
    start: int
    end: int


SPANS = "array<struct<kind: string, start: bigint, `end`: bigint>>"
FOUND = f"struct<base: {SPANS}, added: {SPANS}>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def apart(found: Iterable[Span], taken: Sequence[Span]) -> list[Span]:
    """Those spans that touch none of the taken ones nor an earlier one of their own; ``found`` goes from left to right."""
    taken = sorted(taken, key=lambda t: t.start)
    starts = [t.start for t in taken]
    reach = list(accumulate((t.end for t in taken), max))
    kept: list[Span] = []
    for s in found:
        before = bisect_left(starts, s.end)
        if (not before or reach[before - 1] <= s.start) and (not kept or kept[-1].end <= s.start):
            kept.append(s)
    return kept


def found_array(texts: pa.Array, possible: str,
                find: Callable[[list[str]], list[tuple[list[Span], list[Span]]]]) -> pa.Array:
    """Run ``find`` on the texts that match the expression ``possible``; others and nulls have no spans."""
    texts = pc.fill_null(texts, "")
    at = pc.indices_nonzero(pc.match_substring_regex(texts, possible))
    base: list = [[]] * len(texts)
    added: list = [[]] * len(texts)
    for i, (b, a) in zip(at.to_pylist(), find(texts.take(at).to_pylist()), strict=True):
        base[i], added[i] = [s._asdict() for s in b], [s._asdict() for s in a]
    return pa.StructArray.from_arrays([pa.array(base, _SPAN), pa.array(added, _SPAN)], ["base", "added"])


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """``kind:start:end`` of all spans, comma-joined, ordered by kind as listed and by start, or start first."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    key = (lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"])) if by_start else \
        (lambda s: F.struct(rank(s), s["start"], s["end"], s["kind"]))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(key(s).alias("key"), s.alias("span"))))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(
        ":", x["span"]["kind"], x["span"]["start"].cast("string"), x["span"]["end"].cast("string"))), ",")
