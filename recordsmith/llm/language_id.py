"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The n-grams (one to three characters) are hashed to a fixed number of features.
Document frequencies come from all documents that may be learned from; the
weights are fitted on a bounded sample with the follow-the-regularised-leader
update under an elastic-net penalty, which leaves most of them at zero. A
temperature fitted on held-back rows makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.samples import labelled_sample

FEATURES = 1 << 14
ORDERS = 3
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
PER_LANGUAGE = 1500


def term_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-cased text."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    counts = np.zeros(FEATURES, np.int64)
    for low in range(0, len(chars), CHARS_AT_ONCE):
        part = chars[low:low + CHARS_AT_ONCE + ORDERS - 1]
        gram = np.zeros(len(part), np.uint32)
        for order in range(1, ORDERS + 1):
            starts = min(CHARS_AT_ONCE, len(part) - order + 1)
            if starts < 1:
                break
            gram = gram[:starts] * np.uint32(0x01000193) + part[order - 1:order - 1 + starts] + np.uint32(order)
            counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(18), minlength=FEATURES)
    return counts


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and of those that have each n-gram; a task returns one row for each feature."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found[:-1] += term_counts(text.as_py()) > 0
                n += 1
        found[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(found)], ["feature", "n"])
    rows = docs.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    total = np.zeros(FEATURES + 1, np.int64)
    for feature, n in rows:
        total[feature] = n
    return int(total[-1]), total[:-1]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        return unit(counts * self.idf) @ self.weights + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and probability; ``und`` and 0 for a text without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = softmax(self.logits(term_counts(text)) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def unit(x: np.ndarray) -> np.ndarray:
    return x / (np.sqrt(x @ x) or 1.0)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
                  rate: float = 1.0, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights (features + 1 for the bias, by class) after FTRL-proximal steps over sparse rows."""
    z, n = np.zeros((2, FEATURES + 1, classes))

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))

    for _ in range(epochs):
        for (at, x), label in zip(rows, labels, strict=True):
            w = weight(z[at], n[at])
            p = softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return weight(z, n)


def fit_language_model(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without a language are ignored.

    Counts cover all these rows, the weights at most ``per_language`` documents
    of each language. Without any labelled row the model answers ``und``.
    """
    known = docs.filter(F.col("lang").isNotNull())
    total, having = document_frequencies(known)
    idf = np.log((1 + total) / (1 + having)) + 1

    @F.arrow_udf("struct<at: array<int>, n: array<int>>")
    def sparse(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            counts = term_counts(text.as_py())
            at = np.flatnonzero(counts)
            rows.append({"at": at, "n": counts[at]})
        return pa.array(rows, pa.struct([("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32()))]))

    sample = labelled_sample(known, known.select("doc_id", F.col("lang").alias("label")), per_language)
    got = (sample.select("doc_id", "label", sparse("text").alias("x"))
           .select("doc_id", "label", "x.at", "x.n").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").toArrow())
    named = got["label"].to_pylist()
    languages = sorted(set(named))
    if not languages:
        return LanguageModel([], idf, np.zeros((FEATURES, 0)), np.zeros(0))
    rows = []
    for at, n in zip(got["at"], got["n"], strict=True):
        at, n = at.values.to_numpy(zero_copy_only=False), n.values.to_numpy(zero_copy_only=False)
        rows.append((np.append(at, FEATURES), np.append(unit(n * idf[at]), 1.0)))
    labels = np.array([languages.index(name) for name in named])
    held = max(1, len(rows) // 5) if len(rows) > 5 else 0
    w = follow_leader(rows[held:], labels[held:], len(languages))
    model = LanguageModel(languages, idf, w[:-1], w[-1])
    if held:
        logits = np.array([x @ w[at] for at, x in rows[:held]])
        loss = lambda t: -np.log(softmax(logits / t)[np.arange(held), labels[:held]] + 1e-12).mean()
        model.temperature = min((float(t) for t in np.geomspace(0.05, 5, 60)), key=loss)
    return model


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])
    return predict(text)


def identify_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; the model learns from rows where ``learn_from`` holds."""
    session.checkpoint_root(docs.sparkSession)
    model = fit_language_model(docs.filter(learn_from).select("doc_id", "text", "lang"))
    return docs.select("doc_id", predicted_language(F.col("text"), model).alias("p")).select("doc_id", "p.*")
