"""Toxicity scores from a small convolutional text classifier.

Words are looked up by hash, so no vocabulary of texts is kept; each has an
embedding of its own plus one for its first letters, which inflected forms
share. Filters over one, two and three words run over the whole text, and the
strongest answer of each filter decides.

The classifier learns from every labelled document. These are dealt into parts
of bounded size; in each round all parts start from the same parameters, learn
on their own in numpy, and their changes are averaged. Only sums of fixed size
reach the driver.

Thresholds are calibrated by language, which is read off the function words of
the text; a score is stretched so that every language has its threshold at the
same value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.text import hashed_words

THRESHOLD = 0.7
PREFIX = 5
SIZE = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
ANSWERS = len(WIDTHS) * FILTERS
#: True where a filter has a weight: place of the word in the window, then filter.
REACH = np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)
WORD_PLACES, HEAD_PLACES = 1 << 16, 1 << 14
LEAST_DOCUMENTS = 3
WORDS_AT_ONCE = 1 << 16
PART_DOCUMENTS, PART_WORDS = 1 << 12, 1 << 21
ROUNDS = 4
CUTS = np.linspace(0.1, 0.98, 89)
UNIT = 1 << 24  # changes are added up as whole multiples of 1 / UNIT, which gives the same sum in any order
FUNCTION_WORDS = {
    "en": "the and of to in is that for was with",
    "de": "der die und das den ein nicht mit von ist",
    "fr": "le la les et des une dans que pour est",
    "es": "el los las y del una que por con es",
}


@dataclass
class ToxicityModel:
    """All parameters in one table of ``SIZE`` columns: embeddings, then filters, their bias and the output layer.

    ``words`` and ``heads`` give the embedding row of each hashed word and prefix; row 0 is for rare ones and stays zero.
    """
    words: np.ndarray
    heads: np.ndarray
    table: np.ndarray
    thresholds: dict[int, float] = field(default_factory=dict)

    @classmethod
    def fresh(cls, counts: np.ndarray, seed: int = 7) -> ToxicityModel:
        """Random parameters; ``counts`` has the documents of each hashed word, then of each hashed prefix."""
        rows = np.where(counts >= LEAST_DOCUMENTS, np.cumsum(counts >= LEAST_DOCUMENTS), 0)
        layers = np.concatenate([np.full(ANSWERS * len(REACH), 0.3), np.zeros(len(WIDTHS)), np.full(len(WIDTHS), 0.5), [0]])
        scale = np.concatenate([[0], np.full(rows.max(initial=0), 0.1), layers])
        table = np.random.default_rng(seed).normal(0, 1, (len(scale), SIZE)) * scale[:, None]
        return cls(rows[:WORD_PLACES], rows[WORD_PLACES:], table.astype(np.float32))

    @property
    def dense(self) -> int:
        """The first row after the embeddings."""
        return len(self.table) - ANSWERS * len(REACH) - 2 * len(WIDTHS) - 1

    def layers(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Filters by place, embedding column and number; their bias; output weights; output bias."""
        filters, bias, out, last = np.split(self.table[self.dense:], np.cumsum([ANSWERS * len(REACH), *[len(WIDTHS)] * 2]))
        filters = filters.reshape(len(REACH), ANSWERS, SIZE).transpose(0, 2, 1) * REACH[:, None]
        return filters, bias.ravel(), out.ravel(), last[0, 0]

    def strongest(self, word: np.ndarray, head: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
        """Where each filter answers most, and that answer; what lies beyond the end of the text counts as zero."""
        filters, bias, *_ = layers
        at, best = np.zeros(ANSWERS, np.int64), np.full(ANSWERS, -np.inf if len(word) else 0, np.float32)
        beyond = np.zeros((len(REACH) - 1, SIZE), np.float32)
        for low in range(0, len(word), WORDS_AT_ONCE):
            part = slice(low, low + WORDS_AT_ONCE + len(beyond))
            x = np.concatenate([self.table[word[part]] + self.table[head[part]], beyond])
            n = min(WORDS_AT_ONCE, len(word) - low)
            answers = sum(x[k:k + n] @ f for k, f in enumerate(filters)) + bias
            top = answers.argmax(axis=0)
            found = answers[top, np.arange(ANSWERS)]
            at, best = np.where(found > best, top + low, at), np.maximum(best, found)
        return at, np.maximum(best, 0)

    def probability(self, word: np.ndarray, head: np.ndarray, layers: tuple) -> float:
        return float(sigmoid(self.strongest(word, head, layers)[1] @ layers[2] + layers[3]))

    def score(self, probability: float, language: int) -> float:
        """Stretched so that the threshold of the language lies at ``THRESHOLD``."""
        at = self.thresholds.get(language, self.thresholds.get(-1, 0.5))
        if probability < at:
            return THRESHOLD * probability / at
        return THRESHOLD + (1 - THRESHOLD) * (probability - at) / (1 - at)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lookup(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among the known ones plus one; zero for unknown."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at + 1, 0)


def function_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the function words, and for each (after one for others) its language as a unit row."""
    listed = [(w, k) for k, ws in enumerate(FUNCTION_WORDS.values()) for w in ws.split()]
    hashes = hashed_words(pa.array([w for w, _ in listed]))[0]
    known = np.unique(hashes)
    votes = np.zeros((len(known) + 1, len(FUNCTION_WORDS)), np.int64)
    for h, (_, k) in zip(hashes, listed, strict=True):
        votes[np.searchsorted(known, h) + 1, k] = 1
    return known, votes


def guessed_language(hashes: np.ndarray, known: np.ndarray, votes: np.ndarray) -> int:
    """Number of the language with most function words in the text; -1 without any."""
    total = np.bincount(lookup(known, hashes), minlength=len(known) + 1) @ votes
    return int(total.argmax()) if total.any() else -1


def train(model: ToxicityModel, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weight: np.ndarray,
          seed: int, epochs: int = 2, batch: int = 16, rate: float = 0.01, decay: float = 1e-4) -> np.ndarray:
    """Fit a copy of the parameters to texts (embedding rows of words and prefixes) with Adam.

    Returns the change of each row, and in a last column whether the row took part.
    """
    rng = np.random.default_rng(seed)
    own = ToxicityModel(model.words, model.heads, model.table.copy())
    table, dense = own.table, np.arange(own.dense, len(own.table))
    m, v = np.zeros_like(table), np.zeros_like(table)
    used = np.zeros(len(table), bool)
    order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
    for step, low in enumerate(range(0, len(order), batch), 1):
        chosen = order[low:low + batch]
        rows, g = _gradient(own, [texts[i] for i in chosen], labels[chosen], weight[chosen] / batch)
        rows = np.concatenate([rows, dense])
        g += decay * table[rows]
        m[rows] = 0.9 * m[rows] + 0.1 * g
        v[rows] = 0.99 * v[rows] + 0.01 * g * g
        table[rows] -= rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step) * m[rows] / (np.sqrt(v[rows]) + 1e-7)
        used[rows] = True
    return np.column_stack([table - model.table, used])


def _gradient(model: ToxicityModel, texts: list, labels: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows that take part and the gradients of these and of all layers; only the strongest answers count."""
    layers = model.layers()
    filters, _, out, last = layers
    window = np.arange(len(REACH))
    near = np.zeros((2, len(texts), ANSWERS, len(REACH)), np.int64)
    best = np.zeros((len(texts), ANSWERS), np.float32)
    for i, text in enumerate(texts):
        at, best[i] = model.strongest(*text, layers)
        place = at[:, None] + window
        for k, rows in enumerate(text):
            if len(rows):
                near[k, i] = np.where(place < len(rows), rows[np.minimum(place, len(rows) - 1)], 0)
    error = (sigmoid(best @ out + last) - labels) * weight
    back = np.where(best > 0, error[:, None] * out, 0)
    x = model.table[near[0]] + model.table[near[1]]
    of_filters = np.einsum("bf,bfds->dfs", back, x) * REACH[:, :, None]
    of_words = (back[:, :, None, None] * filters.transpose(2, 0, 1)).reshape(-1, SIZE)
    rows, place = np.unique(near, return_inverse=True)
    summed = np.zeros((len(rows), SIZE))
    np.add.at(summed, place.ravel(), np.concatenate([of_words, of_words]))
    known = rows > 0
    return rows[known], np.concatenate([summed[known], of_filters.reshape(-1, SIZE), back.sum(axis=0).reshape(-1, SIZE),
                                        (error @ best).reshape(-1, SIZE), np.eye(1, SIZE) * error.sum()])


def added_up(parts: DataFrame) -> np.ndarray:
    """The sum of arrays of whole numbers, one in each row of the only column; added in the tasks that hold them."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for value in (v for b in batches for v in b.column(0)):
            new = np.frombuffer(value.as_buffer(), np.int64)
            found = new if found is None else found + new
        if found is not None:
            yield pa.record_batch([pa.array([found.tobytes()], pa.binary())], ["part"])
    rows = parts.mapInArrow(total, "part binary").repartition(1).mapInArrow(total, "part binary").collect()
    return np.frombuffer(rows[0]["part"] if rows else b"", np.int64)


def count_over(examples: DataFrame, size: int, count: Callable[[dict, np.ndarray], None]) -> np.ndarray:
    """``count`` adds each example to an array of ``size`` numbers; returns the array for all examples."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                count(row, found)
        yield pa.record_batch([pa.array([found.tobytes()], pa.binary())], ["part"])
    found = added_up(examples.mapInArrow(counted, "part binary"))
    return found if len(found) else np.zeros(size, np.int64)


def rows_of(model: ToxicityModel, row: dict) -> tuple[np.ndarray, np.ndarray]:
    return model.words[np.frombuffer(row["words"], np.uint16)], model.heads[np.frombuffer(row["heads"], np.uint16)]


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled document as hashed words; an id that repeats keeps one row."""
    @F.arrow_udf("struct<words: binary, heads: binary, language: int>")
    def hashed(texts: pa.Array) -> pa.Array:
        words, bounds, heads = hashed_words(texts, PREFIX)
        known = function_words()
        spans = list(zip(bounds, bounds[1:], strict=False))
        cells = lambda x, n: pa.array([(x[a:b] % np.uint64(n)).astype(np.uint16).tobytes() for a, b in spans], pa.binary())
        return pa.StructArray.from_arrays(
            [cells(words, WORD_PLACES), cells(heads, HEAD_PLACES),
             pa.array([guessed_language(words[a:b], *known) for a, b in spans], pa.int32())], ["words", "heads", "language"])

    session.checkpoint_root(docs.sparkSession)
    ids = labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id") \
        .agg(F.max("label").alias("label"))
    return (docs.select("doc_id", "text").join(ids, "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
            .select("doc_id", (F.col("label") == 1).cast("int").alias("label"), hashed("text").alias("x"))
            .select("doc_id", "label", "x.*").checkpoint())


def next_model(model: ToxicityModel, parts: DataFrame, weights: np.ndarray, seed: int) -> ToxicityModel:
    """One round: each part (a row of ``examples``) learns from ``model``; a row moves by the mean of the parts that use it."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in b.column("examples")):
            rows = part.as_py()
            y = np.array([r["label"] for r in rows])
            change = train(model, [rows_of(model, r) for r in rows], y, weights[y], seed)
            yield pa.record_batch([pa.array([np.rint(change * UNIT).astype(np.int64).tobytes()], pa.binary())], ["part"])

    change = added_up(parts.mapInArrow(learn, "part binary")).reshape(-1, SIZE + 1) / UNIT
    if not len(change):
        return model
    table = model.table + change[:, :-1] / np.maximum(1, change[:, -1:])
    return ToxicityModel(model.words, model.heads, table.astype(np.float32))


def calibrate(model: ToxicityModel, judged: DataFrame, least: int = 10) -> None:
    """Set the threshold of each language where F1 is best; few toxic texts take the common one (-1)."""
    shape = (len(FUNCTION_WORDS) + 1, 2, len(CUTS) + 1)
    layers = model.layers()

    def count(row: dict, found: np.ndarray) -> None:
        cut = np.searchsorted(CUTS, model.probability(*rows_of(model, row), layers), side="right")
        found.reshape(shape)[row["language"] + 1, row["label"], cut] += 1

    def best(n: np.ndarray) -> float:
        above = n[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
        f1 = 2 * above[1] / np.maximum(1, above.sum(axis=0) + n[1].sum())
        return float(np.median(CUTS[f1 >= f1.max() - 1e-9]))

    found = count_over(judged, int(np.prod(shape)), count).reshape(shape)
    if found[:, 1].sum() >= 1:
        model.thresholds[-1] = best(found.sum(axis=0))
    for language, n in enumerate(found[1:]):
        if n[1].sum() >= least:
            model.thresholds[language] = best(n)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from all documents that ``labels`` (``doc_id``, ``label``; 1 is toxic) marks.

    A quarter of them sets the thresholds, the others the parameters; where a label is rare, all serve for both.
    """
    examples = labelled_examples(docs, labels)
    held = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(4)) == 0
    sizes = {r["label"]: r for r in examples.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("words") / 2).alias("n_words")).collect()}
    n_of = np.array([sizes[k]["n"] if k in sizes else 0 for k in (0, 1)])
    learned, judged = (examples.filter(~held), examples.filter(held)) if n_of.min() >= 40 else (examples, examples)

    def count(row: dict, found: np.ndarray) -> None:
        found[np.unique(np.frombuffer(row["words"], np.uint16))] += 1
        found[WORD_PLACES + np.unique(np.frombuffer(row["heads"], np.uint16)).astype(np.int64)] += 1

    model = ToxicityModel.fresh(count_over(learned, WORD_PLACES + HEAD_PLACES, count))
    weights = n_of.sum() / 2 / np.maximum(1, n_of)
    n_parts = int(max(1, n_of.sum() / PART_DOCUMENTS, sum(r["n_words"] for r in sizes.values()) / PART_WORDS))
    example = F.struct("doc_id", "label", "words", "heads")
    # Dealt once, as every round reads the same parts.
    parts = (learned.groupBy(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(n_parts)).alias("part"))
             .agg(F.array_sort(F.collect_list(example)).alias("examples")).select("examples").checkpoint())
    for turn in range(ROUNDS):
        model = next_model(model, parts, weights, turn)
    calibrate(model, judged)
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for every text; null and empty texts have the score of no words."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        hashes, bounds, heads = hashed_words(texts, PREFIX)
        words, heads = model.words[hashes % np.uint64(WORD_PLACES)], model.heads[heads % np.uint64(HEAD_PLACES)]
        known, layers = function_words(), model.layers()
        found = []
        for a, b in zip(bounds, bounds[1:], strict=False):
            p = model.probability(words[a:b], heads[a:b], layers)
            found.append(model.score(p, guessed_language(hashes[a:b], *known)))
        return pa.array(found, pa.float64())
    return score(text)
