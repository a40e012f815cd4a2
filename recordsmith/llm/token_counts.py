"""Token counts of texts for a byte-level BPE tokenizer, without encoding the texts.

A tokenizer of this kind first cuts a text into pre-tokens and then each of them
into pieces, independently. Texts repeat their words, so the pieces are counted
once for each distinct pre-token that a task meets; these counts are joined to how
often each document has the pre-token, and summed. No text is ever turned into
ids, and nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from operator import mul

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PLAIN = regex.compile(r"[\t-\r\x20-\x7e\u00a0-\u024f\u2010-\u2027\u20ac]*")
TEXTS_AT_ONCE = 256
MOST_KNOWN = 1 << 20


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1 characters stand for
    themselves, the others follow from code point 256."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return "".join(chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256))


class PieceCounter:
    """Counts the tokens of texts as the tokenizer in a file would."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = byte_letters()
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self.pieces: dict[str, int] = {}

    def pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens in order. Texts beyond common Latin letters and signs are cut by the library itself,
        whose Unicode tables may be of another version."""
        if PLAIN.fullmatch(text):
            return PRE_TOKEN.findall(text)
        return [text[a:b] for _, (a, b) in self.cut(text)]

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; strings of special tokens count as one."""
        split = [self.special.split(t or "") if self.special else [t or ""] for t in texts]
        frequencies = [Counter(chain.from_iterable(map(self.pre_tokens, parts))) for parts in split]
        if len(self.pieces) > MOST_KNOWN:
            self.pieces = {}
        pieces = self.pieces
        for p in set().union(*frequencies) - pieces.keys():
            pieces[p] = len(self.model.tokenize(p.encode().decode("latin-1").translate(self.letters)))
        return [len(parts) - 1 + sum(map(mul, map(pieces.__getitem__, f), f.values()))
                for parts, f in zip(split, frequencies, strict=True)]


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text; a null text has none. ``tokenizer`` is a file that every executor can read."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(tokenizer)
        for texts in batches:
            parts = (texts.slice(low, TEXTS_AT_ONCE).to_pylist() for low in range(0, len(texts), TEXTS_AT_ONCE))
            yield pa.array(list(chain.from_iterable(map(counter.count, parts))), pa.int64())
    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row."""
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
