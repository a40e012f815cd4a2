"""Text helpers shared by the corpus operators: words, row identity and hashed words.

A *word* is a run of characters other than the space and the controls from tab
to carriage return, the same set in column expressions and in ``bytes.split``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; no text gives an empty array."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), SPACES[1:], F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def free_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` does not use yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def text_key(text: Column) -> Column:
    """With the document id it tells rows apart where ids repeat; equal rows share it."""
    return F.xxhash64(text)


def row_key(df: DataFrame) -> Column:
    """A hash of the whole row but for columns with maps, which have no order."""
    return F.xxhash64(*[df[f"`{f.name}`"] for f in df.schema if "map<" not in f.dataType.simpleString()])


# Hashed words ---------------------------------------------------------------

BLOCK = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(BLOCK, MULTIPLIER, np.uint64), dtype=np.uint64)


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z and maps ``separators`` to zero; other bytes stay, but a zero that is none becomes 255."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


TERM_BYTES = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
WORD_BYTES = byte_table(SPACES.encode())


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets that part them; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def hashed_words(texts: pa.Array, prefix: int = 0,
                 table: np.ndarray = TERM_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hash every word of a batch of texts, ASCII case ignored.

    ``table`` says what parts words: with ``TERM_BYTES`` all ASCII characters but
    letters and digits, with ``WORD_BYTES`` only spaces. Returns the hashes in
    order, the index of each text's first word (one more entry at the end) and,
    with ``prefix``, hashes of each word's first bytes. Memory beyond the result
    is bounded by a block of text, whatever the length of a text or a word.
    """
    data, bounds = utf8(texts)
    begins, sums, heads = [], [], []
    carried = 0  # bytes so far of the word that goes on in the next block
    for low in range(int(bounds[0]), int(bounds[-1]), BLOCK):
        block = table[data[low:min(low + BLOCK, int(bounds[-1]))]]
        inside = block != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = bounds[np.searchsorted(bounds, low):np.searchsorted(bounds, low + len(block))] - low
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        goes_on = carried > 0 and inside[0] and not (len(edges) and edges[0] == 0)
        if len(starts):
            place = _places(starts, len(block))
            if goes_on:
                place[:starts[1] if len(starts) > 1 else None] += carried
            value = block * POWERS[place % len(POWERS)]
            found = [np.add.reduceat(value, starts)]
            if prefix:
                found.append(np.add.reduceat(np.where(place < prefix, value, np.uint64(0)), starts))
            for kept, new in zip((sums, heads), found, strict=False):
                if goes_on:
                    kept[-1][-1:] += new[:1]
                if len(starts) > goes_on:
                    kept.append(new[int(goes_on):])
            begins.append(starts[int(goes_on):] + low)
        carried = int(place[-1]) + 1 if len(starts) and inside[-1] else 0
    joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return (mixed(joined(sums, np.uint64)), np.searchsorted(joined(begins, np.int64), bounds),
            mixed(joined(heads, np.uint64)) if prefix else None)


def _places(starts: np.ndarray, length: int) -> np.ndarray:
    """Distance of each byte from the start of its word; bytes before the first word count from zero."""
    starts = np.concatenate([[0], starts])
    return np.arange(length) - np.repeat(starts, np.diff(starts, append=length))
