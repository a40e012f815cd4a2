"""Find benchmark items in documents.

An item is in a document if some window of the item's length is similar enough:
the weighted Jaccard similarity of their five-word shingles, counted with
repeats. Shingles of few items weigh more.

No such window is missed. A window that is similar enough lacks at most a fifth
of the item's weight, so it has at least one of the item's rarest shingles that
together weigh more than that. Only around those are windows compared, and there
every one is: the shared weight is kept up to date while the window slides.

Items of fewer than five words have no such shingle and are found where all
their words occur in a row.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.text import free_name, hashed_words, mixed

SHINGLE = 5
SIMILARITY = 0.8
ROUNDING = 1e-9
ITEMS_AT_ONCE = 4096
MATCHES = "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"


def shingles(hashes: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mixed(total * np.uint64(31) + hashes[k:k + count])
    return total


class ItemIndex:
    """Benchmark items, ready to be searched; an item without words is never found."""

    def __init__(self, items: list[tuple[int, str | None]]):
        hashes, bounds, _ = hashed_words(pa.array([t for _, t in items], pa.string()))
        parts = [shingles(hashes[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        spread = Counter(s for p in parts for s in set(p.tolist()))
        self.rarity = {s: 1 + log(len(items) / n) for s, n in spread.items()}
        self.unknown = 1 + log(len(items) or 1)
        self.ids = [i for i, _ in items]
        self.sizes = [len(p) for p in parts]
        self.bags = [Counter(p.tolist()) for p in parts]
        self.weights = [sum(self.rarity[s] * n for s, n in bag.items()) for bag in self.bags]
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
            if 0 < b - a < SHINGLE:
                self.short[int(b - a)][int(shingles(hashes[a:b], int(b - a))[0])].append(item)
        self.short = {size: dict(runs) for size, runs in self.short.items()}
        self.marks = self._marks()
        self.marked = np.array(sorted(self.marks), np.uint64)

    def _marks(self) -> dict[int, list[int]]:
        """Items by their rarest shingles, of which every window that is similar enough has one."""
        marks = defaultdict(list)
        for item, bag in enumerate(self.bags):
            spare = (1 - SIMILARITY + ROUNDING) * self.weights[item]
            for s in sorted(bag, key=lambda s: (-self.rarity[s], s)):
                marks[s].append(item)
                spare -= self.rarity[s] * bag[s]
                if spare < 0:
                    break
        return dict(marks)

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of shingle counts; shingles of few items weigh more."""
        bag, seen = self.bags[item], Counter(window.tolist())
        weigh = lambda s: self.rarity.get(s, self.unknown)
        shared = sum(weigh(s) * min(n, seen[s]) for s, n in bag.items() if s in seen)
        return shared / (sum(weigh(s) * n for s, n in (bag | seen).items()) or 1.0)

    def search(self, parts: np.ndarray, bounds: np.ndarray) -> dict[int, dict[int, tuple[float, int]]]:
        """For each document with a match: its best similarity and first word by item.

        ``parts`` holds the shingles of all documents, ``bounds`` where each begins.
        """
        found: dict[int, dict[int, tuple[float, int]]] = defaultdict(dict)
        if not len(self.marked):
            return found
        nearest = self.marked[np.minimum(np.searchsorted(self.marked, parts), len(self.marked) - 1)]
        places = np.flatnonzero(nearest == parts)
        docs = np.searchsorted(bounds, places, "right") - 1
        runs: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for place, doc, shingle in zip(places.tolist(), docs.tolist(), parts[places].tolist(), strict=True):
            for item in self.marks[shingle]:
                known = runs[doc, item]
                if known and place - known[-1][1] <= self.sizes[item]:
                    known[-1][1] = place
                else:
                    known.append([place, place])
        for (doc, item), known in runs.items():
            low, high = int(bounds[doc]), int(bounds[doc + 1])
            for first, last in known:
                start = self._best_start(item, parts, low, high, first - self.sizes[item] + 1, last)
                begin = max(low, start)
                likeness = self.similarity(item, parts[begin:min(high, start + self.sizes[item])])
                if likeness >= SIMILARITY - ROUNDING and likeness > found.get(doc, {}).get(item, (0.0, 0))[0]:
                    found[doc][item] = (likeness, begin - low)
        return found

    def search_short(self, hashes: np.ndarray, bounds: np.ndarray, found: dict[int, dict[int, tuple[float, int]]]) -> None:
        """Add the short items that occur word for word; ``hashes`` holds the words of all documents."""
        for size, known in self.short.items():
            runs = shingles(hashes, size)
            for place in np.flatnonzero(np.isin(runs, np.array(list(known), np.uint64))):
                doc = int(np.searchsorted(bounds, place, "right")) - 1
                if place + size <= bounds[doc + 1]:
                    for item in known[int(runs[place])]:
                        found[doc].setdefault(item, (1.0, int(place - bounds[doc])))

    def _best_start(self, item: int, parts: np.ndarray, low: int, high: int, first: int, last: int) -> int:
        """Where the most similar window begins, from ``first`` to ``last``.

        The document reaches from ``low`` to ``high``; windows that stick out of it are cut there.
        """
        size, bag, whole = self.sizes[item], self.bags[item], self.weights[item]
        begin = max(low, first)
        near = parts[begin:min(high, last + size)].tolist()
        seen: dict[int, int] = defaultdict(int)
        shared = total = most = 0.0
        best = first
        for place in range(begin, last + size):
            if place < high:
                s = near[place - begin]
                weight = self.rarity.get(s, self.unknown)
                total += weight
                shared += weight if seen[s] < bag[s] else 0
                seen[s] += 1
            if place - size >= begin:
                s = near[place - size - begin]
                weight = self.rarity.get(s, self.unknown)
                total -= weight
                seen[s] -= 1
                shared -= weight if seen[s] < bag[s] else 0
            if place - size + 1 >= first and (likeness := shared / (whole + total - shared)) > most + ROUNDING:
                most, best = likeness, place - size + 1
        return best


def matches(text: Column, index: ItemIndex) -> Column:
    """The items found in a text, as an array of item, similarity and number of the first word."""
    @F.arrow_udf(MATCHES)
    def search(texts: pa.Array) -> pa.Array:
        hashes, bounds, _ = hashed_words(texts)
        # Shingles that cross into the next document are left out.
        parts = shingles(hashes)
        counts = np.maximum(np.diff(bounds) - SHINGLE + 1, 0)
        starts = np.concatenate([[0], np.cumsum(counts)])
        keep = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], counts)
        found = index.search(parts[keep], starts)
        index.search_short(hashes, bounds, found)
        rows = [[{"item_id": index.ids[i], "similarity": s, "first_word": w} for i, (s, w) in found[d].items()]
                if d in found else [] for d in range(len(texts))]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                                  ("first_word", pa.int64())])))
    return search(text)


def item_blocks(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark in blocks of bounded size; each is searched in all documents."""
    blocks = -(-benchmark.count() // ITEMS_AT_ONCE)
    for k in range(blocks):
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield ItemIndex([tuple(r) for r in part.select("item_id", "text").collect()])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns ``doc_id, item_id, similarity, first_word``. Case and punctuation do
    not count. Null and empty texts contain nothing; repeated rows repeat.
    """
    parts = [docs.select("doc_id", F.inline(matches(F.col("text"), index))) for index in item_blocks(benchmark)]
    empty = docs.limit(0).select("doc_id", F.inline(F.array().cast(MATCHES)))
    return reduce(DataFrame.unionByName, parts) if parts else empty


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; columns stay."""
    found = free_name(docs, "leaks")
    for index in item_blocks(benchmark):
        docs = docs.withColumn(found, matches(F.col("text"), index)).filter(F.size(found) == 0).drop(found)
    return docs
