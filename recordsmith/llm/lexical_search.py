"""Ranked lexical search of many items in a large corpus, with the corpus as the stream.

The items are the small side. Their terms form an inverted index that every task
holds; documents pass through it once, and each task keeps a heap of the best
documents of every item. The heaps are merged at the end. A document is thus
compared only with items that share a term with it, and nothing is sorted or
shuffled but the heaps.

Texts are read once: a first pass counts in each document the terms that any
item has, which also gives the statistics of the corpus that weights need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heapreplace
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.text import hashed_words
from recordsmith.operators.sequence import top_k_per_group

ITEMS_AT_ONCE = 1 << 16
CELLS = 1 << 20
LENGTH_SHARE = 25  # percent of a document's length that counts against the mean length


@dataclass
class TermIndex:
    """Items by term: those with the term at place ``t`` are ``items[starts[t]:starts[t + 1]]``, ``times`` each."""
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    count: int


def index_items(texts: list[str | None]) -> TermIndex:
    """Index the items by their place in the list; a null text has no terms."""
    hashes, bounds, _ = hashed_words(pa.array(texts, pa.string()))
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    terms, place = np.unique(hashes, return_inverse=True)
    pairs, times = np.unique(np.stack([place, owner]), axis=1, return_counts=True)
    return TermIndex(terms, np.searchsorted(pairs[0], np.arange(len(terms) + 1)), pairs[1], times, len(texts))


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n`` (all terms, with repeats), ``at`` and ``tf``: places in ``terms`` and their occurrences.

    Documents without any term have no row.
    """
    schema = docs.select("doc_id").schema.simpleString()[7:-1] + ", n: bigint, at: array<int>, tf: array<bigint>"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds, _ = hashed_words(batch.column(1))
            place = np.minimum(np.searchsorted(terms, hashes), max(len(terms) - 1, 0))
            known = np.flatnonzero(terms[place] == hashes) if len(terms) else np.zeros(0, np.int64)
            doc = np.searchsorted(bounds, known, "right") - 1
            found, tf = np.unique(doc * max(len(terms), 1) + place[known], return_counts=True)
            doc, at = np.divmod(found, max(len(terms), 1))
            edges = pa.array(np.searchsorted(doc, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(edges, pa.array(x)) for x in (at.astype(np.int32), tf.astype(np.int64))]
            sizes = np.diff(bounds)
            rows = pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *lists], ["doc_id", "n", "at", "tf"])
            yield rows.filter(pa.array(sizes > 0))
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def best_of_each_item(counted: DataFrame, index: TermIndex, weights: np.ndarray, documents: int, length: int,
                      k: int) -> DataFrame:
    """``item`` (place in the index), ``doc_id, score``: the ``k`` best documents of every task for each item.

    ``weights`` has the weight of each term, ``documents`` and ``length`` the
    number of documents and of all their terms.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.count)]
        least = np.zeros(index.count, np.int64)  # a document has to score more, or as much with a smaller id
        step = max(1, CELLS // max(1, index.count))
        for batch in batches:
            for low in range(0, len(batch), step):
                part = batch.slice(low, step)
                ids, scores = part.column(0).to_numpy(zero_copy_only=False), _scores(part, index, weights, documents, length)
                bar = least if len(scores) <= k else np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                for doc, item in zip(*np.nonzero((scores >= bar) & (scores > 0)), strict=True):
                    heap, entry = heaps[item], (int(scores[doc, item]), -int(ids[doc]))
                    if len(heap) < k:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        found = [(i, -doc, score) for i, heap in enumerate(heaps) for score, doc in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item", "doc_id", "score"])
    return counted.filter("doc_id IS NOT NULL AND size(at) > 0").mapInArrow(search, "item long, doc_id long, score long")


def _scores(part: pa.RecordBatch, index: TermIndex, weights: np.ndarray, documents: int, length: int) -> np.ndarray:
    """Score of every item (column) in every document (row) of a part."""
    sizes = part.column("n").to_pylist()
    norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // length for n in sizes], np.int64)
    lists = part.column("at")
    doc = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
    at, tf = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("at", "tf"))
    gain = weights[at] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[doc]))
    reach = index.starts[at + 1] - index.starts[at]
    posting = np.arange(reach.sum()) + np.repeat(index.starts[at] - (np.cumsum(reach) - reach), reach)
    scores = np.zeros(len(part) * index.count, np.int64)
    np.add.at(scores, np.repeat(doc, reach) * index.count + index.items[posting], np.repeat(gain, reach) * index.times[posting])
    return scores.reshape(len(part), index.count)


def search_items(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id, rank`` (from 1), ``doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, ASCII case
    ignored. A term that few documents have weighs more; repeats in a document
    count less and less, also the longer it is. Only scores above 0 count, equal
    scores go by ascending ``doc_id``. Documents without terms count nowhere,
    those without an id only in the statistics. Items with equal id and text are
    one. Repeated document rows are ranked row by row.
    """
    spark = docs.sparkSession
    session.checkpoint_root(spark)
    # The items are the query: their terms are held in memory by driver and tasks, eight bytes for each.
    asked = [(r["item_id"], r["text"]) for r in items.select("item_id", "text").distinct().orderBy("item_id", "text").collect()]
    terms = index_items([t for _, t in asked]).terms
    counted = count_terms(docs, terms).checkpoint()
    documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = np.zeros(len(terms), np.int64)
    for r in counted.select(F.explode("at").alias("at")).groupBy("at").count().collect():
        having[r["at"]] = r["count"]
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * int(d) + 1))) for d in having], np.int64)
    found = []
    for low in range(0, len(asked), ITEMS_AT_ONCE):
        block = asked[low:low + ITEMS_AT_ONCE]
        index = index_items([t for _, t in block])
        own = np.searchsorted(terms, index.terms)
        starts = np.zeros(len(terms) + 1, np.int64)
        starts[own + 1] = np.diff(index.starts)
        index = TermIndex(terms, np.cumsum(starts), index.items, index.times, index.count)
        best = best_of_each_item(counted, index, weights, documents, length, k)
        found.append(best.withColumn("item", F.col("item") + low))
    named = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(asked)],
                                  f"place long, item_id {items.schema['item_id'].dataType.simpleString()}")
    if not found:
        return named.select("item_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("doc_id"),
                            F.lit(1).cast("long").alias("score"))
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionByName(more)
    ranked = top_k_per_group(merged, ["item"], [F.desc("score"), F.col("doc_id")], k)
    return ranked.join(named, F.col("item") == F.col("place")).select("item_id", "rank", "doc_id", "score")
