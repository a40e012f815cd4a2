"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared around *anchors*, the codewords of a covering code.
Two blocks of 23 bits each use the perfect binary Golay code: every block value
is within 3 bits of exactly one codeword, so every fingerprint has one home
anchor among 2**24. A fingerprint is also replicated to each anchor within the
covering radius plus the threshold. If two fingerprints differ in at most the
threshold, the one is then present at the home anchor of the other, so
comparing homes with guests anchor by anchor finds every link once.

Documents with the same fingerprint are one node, however many there are, so a
large group of copies is a single row in the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.text import free_name, text_key
from recordsmith.operators.components import connected_components

SEED = 42
BLOCK_BITS = 23
RADIUS = 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
MAX_DISTANCE = 4
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the word shingles of a text, repeats counted, as an unsigned 64-bit integer.

    ASCII letters are lower-cased. A text shorter than a shingle is one shingle;
    a text without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    for _ in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in islice(grams, SHINGLES_AT_ONCE)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big")


def fingerprint_column(text: Column, shingle: int) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))
    return of(text)


class AnchorCode:
    """The Golay code over a 23-bit block: which codewords lie within the covering radius plus some bits."""

    def __init__(self, extra: int):
        powers = [1]
        for _ in range(BLOCK_BITS - 1):
            shifted = powers[-1] << 1
            powers.append(shifted ^ GENERATOR if shifted >> 11 else shifted)
        self.low = self._sums(powers[:12])
        self.high = self._sums(powers[12:])
        found: dict[int, list[tuple[int, int]]] = {s: [] for s in range(2048)}
        for weight in range(RADIUS + extra + 1):
            for bits in combinations(range(BLOCK_BITS), weight):
                flips = sum(1 << b for b in bits)
                found[int(self.syndrome(np.array([flips]))[0])].append((flips, max(0, weight - RADIUS)))
        width = max(map(len, found.values()))
        self.flips = np.zeros((2048, width), np.int64)
        self.excess = np.full((2048, width), extra + 1, np.int8)
        for s, patterns in found.items():
            self.flips[s, :len(patterns)] = [p[0] for p in patterns]
            self.excess[s, :len(patterns)] = [p[1] for p in patterns]

    @staticmethod
    def _sums(parts: list[int]) -> np.ndarray:
        table = np.zeros(1, np.int64)
        for part in parts:
            table = np.concatenate([table, table ^ part])
        return table

    def syndrome(self, block: np.ndarray) -> np.ndarray:
        return self.low[block & 4095] ^ self.high[block >> 12]


def anchors(prints: np.ndarray, code: AnchorCode, extra: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the fingerprint and anchor, for each anchor within the covering radius plus ``extra`` bits."""
    mask = (1 << BLOCK_BITS) - 1
    one, two = prints & mask, (prints >> BLOCK_BITS) & mask
    s, t = code.syndrome(one), code.syndrome(two)
    near = code.excess[s][:, :, None] + code.excess[t][:, None, :] <= extra
    row, i, j = np.nonzero(near)
    return row, (one[row] ^ code.flips[s[row], i]) | ((two[row] ^ code.flips[t[row], j]) << BLOCK_BITS)


def replicate(prints: DataFrame, extra: int) -> DataFrame:
    """``(anchor, fingerprint)`` for each anchor within the covering radius plus ``extra`` bits."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = AnchorCode(extra)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2048):
                part = values[at:at + 2048]
                row, anchor = anchors(part, code, extra)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(part[row])], ["anchor", "fingerprint"])
    return prints.select("fingerprint").mapInArrow(spread, "anchor long, fingerprint long")


def linked_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints that differ in 1 to ``distance`` bits, each pair once."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE} bits")
    home = replicate(prints, 0).withColumnRenamed("fingerprint", "a")
    guest = replicate(prints, distance).withColumnRenamed("fingerprint", "b")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return home.join(guest, (home["anchor"] == guest["anchor"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int, distance: int, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_key, fingerprint`` (signed) and ``component_id``.

    ``component_id`` is the smallest document id reachable over links of at most
    ``distance`` bits. Null and empty texts have fingerprint zero and link like
    any other. Documents without an id take part; a group of only such documents
    has a null ``component_id``. Repeated rows stay, each with its row.
    """
    session.checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"),
                         fingerprint_column(F.col(text), shingle).alias("fingerprint")).checkpoint()
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    members = connected_components(linked_prints(prints, distance), "a", "b") \
        .withColumnRenamed("node", "fingerprint")
    placed = prints.join(members, "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "component").select("fingerprint", "component_id", "component")
    return marked.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """Keep one document of each group: the one with the smallest id (then text key); columns stay.

    Documents without an id come after all others of their group.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    kept = (near_duplicates(docs, shingle, distance).groupBy("component").agg(first.alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")))
    key = free_name(docs, "text_key")
    keyed = docs.withColumn(key, text_key(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[key] == kept["kept_key"])
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
