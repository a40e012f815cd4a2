"""Near-duplicate documents by the similarity of their shingle sets, found along chosen paths.

Documents are sent down random trees. At a node, some minwise tokens are chosen,
the same for all its documents, and each document moves on to the child that its
own token names; similar sets have mostly the same tokens and travel together.
Small nodes are compared exhaustively on full sets. Large ones branch again. A
pair at the threshold shares a token with that probability, so a few independent
trees leave it a chance of one in a hundred thousand to be missed.

Equal sets are one entry, however many documents have them, and nodes that hold
the same sets as another are compared once. Entries that stay together however
often they branch are a dense family; it is cut into blocks, and every two blocks
are compared. Comparing yields a star for each group that hangs together, never
all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.text import WORD_BYTES, hashed_words, mixed, text_key
from recordsmith.operators.components import connected_components

TREES = 7
BRANCHES = 2
BRANCH_TOKENS = 24
SMALL_NODE = 2000  # comparing that many sets costs about as much as reading them
TEXTS_AT_ONCE = 256
SMALL_WEIGHT = 1 << 22  # shingles
THINNED = 0.85
MOST_LEVELS = 12
SHARED_AT_ONCE = 1 << 12
SHINGLES_AT_ONCE = 1 << 20
EMPTY = b""


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's different word shingles; a shorter text is one shingle as a whole."""
    hashes, bounds, _ = hashed_words(texts, table=WORD_BYTES)
    found = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        width = min(size, b - a)
        count = b - a - width + 1 if width else 0
        total = np.full(count, width, np.uint64)
        for k in range(width):
            total = mixed(total * np.uint64(31) + hashes[a + k:a + k + count])
        found.append(np.unique(total))
    return found


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each of a fixed number of random orders, the first shingle of the set, as 32 bits of its rank."""
    seeds = mixed(np.arange(1, TREES + BRANCH_TOKENS + 1, dtype=np.uint64))
    low = np.full(len(seeds), ~np.uint64(0))
    for at in range(0, len(shingles), SHINGLES_AT_ONCE // len(seeds)):
        part = shingles[at:at + SHINGLES_AT_ONCE // len(seeds)]
        low = np.minimum(low, mixed(part[:, None] ^ seeds).min(axis=0))
    return low.astype(np.uint32).view(np.int32)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets; no bytes for the empty set."""
    if not len(shingles):
        return EMPTY
    return np.array([mixed(shingles).sum(), mixed(~shingles).sum()], np.uint64).tobytes()


def set_summary(text: Column, size: int) -> Column:
    """A struct of ``n_shingles``, ``set_key`` and ``tokens`` for each text."""
    fields = [("n_shingles", pa.int64()), ("set_key", pa.binary()), ("tokens", pa.list_(pa.int32()))]

    @F.arrow_udf("struct<n_shingles: bigint, set_key: binary, tokens: array<int>>")
    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, size)
        columns = [[len(s) for s in sets], [set_key(s) for s in sets], [minwise_tokens(s) for s in sets]]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)],
                                          [n for n, _ in fields])
    return summarize(text)


def _node_sizes(members: DataFrame) -> DataFrame:
    """Nodes with at least two entries: ``node, n, weight``; of nodes with the same entries, one."""
    sizes = (members.groupBy("node").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("weight"), F.max("parent_n").alias("parent_n"),
        F.bit_xor(F.xxhash64("set_key")).alias("x"), F.bit_xor(F.xxhash64("set_key", F.lit(1))).alias("y"))
        .filter(F.col("n") > 1))
    return sizes.groupBy("n", "weight", "x", "y").agg(F.min("node").alias("node"), F.max("parent_n").alias("parent_n")) \
        .select("node", "n", "weight", "parent_n")


def chosen_nodes(entries: DataFrame) -> DataFrame:
    """``task, set_key``: groups of bounded size, which together hold nearly every similar pair.

    ``entries`` has ``set_key, n_shingles, tokens``, one row for each different set.
    """
    first = F.transform(F.slice("tokens", 1, TREES), lambda t, i: F.xxhash64(i, t))
    members = entries.select("set_key", "n_shingles", F.explode(first).alias("node"),
                             F.lit(None).cast("long").alias("parent_n"))
    tasks = []
    for level in range(MOST_LEVELS):
        placed = members.join(_node_sizes(members).withColumnRenamed("parent_n", "before"), "node").checkpoint()
        small = (F.col("n") <= SMALL_NODE) & (F.col("weight") <= SMALL_WEIGHT) | (F.col("n") == 2)
        # What hardly thins out from a node to its child is similar throughout.
        dense = F.coalesce(F.col("n") > THINNED * F.col("before"), F.lit(False)) if level < MOST_LEVELS - 1 else F.lit(True)
        tasks.append(placed.filter(small).select(F.col("node").alias("task"), "set_key"))
        tasks.append(_block_pairs(placed.filter(~small & dense)))
        large = placed.filter(~small & ~dense)
        if large.isEmpty():
            break
        pick = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(BRANCH_TOKENS // BRANCHES)) * BRANCHES + TREES
        children = F.transform(F.sequence(F.lit(1), F.lit(BRANCHES)), lambda b: F.xxhash64(
            "node", b, F.element_at("tokens", (pick + b).cast("int"))))
        members = (large.select("set_key", "node", "n").join(entries, "set_key")
                   .select("set_key", "n_shingles", F.col("n").alias("parent_n"), F.explode(children).alias("node")))
    found = tasks[0]
    for more in tasks[1:]:
        found = found.unionByName(more)
    return found


def _block_pairs(members: DataFrame) -> DataFrame:
    """Cut each node into blocks of bounded size; every two of them are a task."""
    blocks = F.greatest(F.lit(2), F.ceil(F.col("n") / (SMALL_NODE / 2)), F.ceil(F.col("weight") / (SMALL_WEIGHT / 2)))
    cut = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("set_key", F.lit(2)), F.col("blocks")))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("block"))
    return (cut.withColumn("other", F.explode(others))
            .select(F.xxhash64("node", F.least("block", "other"), F.greatest("block", "other")).alias("task"), "set_key"))


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest place that links lead to; sets link if ``percent`` of their union is shared."""
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, SHARED_AT_ONCE):
        part = slice(*np.searchsorted(column, [low, low + SHARED_AT_ONCE]))
        has = np.zeros((len(sets), min(SHARED_AT_ONCE, int(column[-1]) + 1 - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        common += (has @ has.T).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(linked, True)
    group = np.arange(len(sets))
    while True:
        lower = np.where(linked, group, len(sets)).min(axis=1)
        if (lower == group).all():
            return group
        group = lower


def linked_sets(tasks: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: keys of sets that hang together in a task. ``tasks`` has ``task, set_key, text``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[tuple[int, bytes, np.ndarray]]:
            for batch in batches:
                for low in range(0, len(batch), TEXTS_AT_ONCE):
                    part = batch.slice(low, TEXTS_AT_ONCE)
                    yield from zip(part["task"].to_pylist(), part["set_key"].to_pylist(),
                                   shingle_sets(part["text"], size), strict=True)
        for _, task in groupby(entries(), key=lambda e: e[0]):
            _, keys, sets = zip(*task, strict=True)
            group = similar_groups(list(sets), percent)
            at = np.flatnonzero(group != np.arange(len(group)))
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array([keys[i] for i in group[at]], pa.binary()),
                                                  pa.array([keys[i] for i in at], pa.binary())], ["a", "b"])
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a binary, b binary")


def set_duplicates(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document row: ``doc_id, n_shingles`` (size of its set) and ``component_id``.

    Sets hold the different runs of ``size`` words, ASCII case ignored. Two
    documents link if their sets share at least ``percent`` of their union;
    ``component_id`` is the smallest id reachable. Null texts and texts without
    words link with nothing and keep their own id. Repeated rows stay. Documents
    without an id take part; a group of only such documents has no id.
    """
    session.checkpoint_root(docs.sparkSession)
    marked = (docs.select("doc_id", text_key(F.col("text")).alias("text_key"), set_summary(F.col("text"), size).alias("s"))
              .select("doc_id", "text_key", "s.*").checkpoint())
    sample = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    entries = (marked.filter(F.col("set_key") != F.lit(EMPTY)).groupBy("set_key")
               .agg(F.min(sample).alias("sample"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens"))
               .checkpoint())
    tasks = chosen_nodes(entries.select("set_key", "n_shingles", "tokens")).checkpoint()
    wanted = (entries.join(tasks.select("set_key").distinct(), "set_key")
              .select("set_key", F.col("sample.doc_id").alias("sample_id"), F.col("sample.text_key").alias("sample_text")))
    texts = (docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
             .join(wanted, F.col("doc_id").eqNullSafe(F.col("sample_id")) & (F.col("text_key") == F.col("sample_text")))
             .select("set_key", "text").dropDuplicates(["set_key"]))
    links = linked_sets(tasks.join(texts, "set_key").select("task", "set_key", "text"), size, percent)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_key")
    placed = (entries.select("set_key", F.col("sample.doc_id").alias("first_id")).join(groups, "set_key", "left")
              .withColumn("component", F.coalesce("component", "set_key")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("set_key", "component_id")
    return (marked.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.col("component_id")).alias("component_id")))
