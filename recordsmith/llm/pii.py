"""Personal data in texts: fixed patterns, and a character tagger that finds what they miss.

The tagger is a bidirectional LSTM over characters with a CRF on top, written
and trained in numpy. Its training spans are those that the patterns find in a
bounded sample of text windows. It reads every stretch of text around a digit or
an at sign, which all kinds of span contain, in overlapping windows; where
windows overlap, a character takes its tag from the one that sees more of its
surroundings, and spans are read off the joined tags.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.spans import FOUND, Span, apart, found_array
from recordsmith.operators.sequence import top_k_per_group

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
POSSIBLE = "[0-9@]"
TRIGGER = re.compile(POSSIBLE)
MARGIN, WINDOW, OVERLAP = 24, 96, 48
SAMPLE = 2500
WINDOWS_AT_ONCE = 2048


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of name, at sign and domain, found from the at signs so that long words cost little."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        domain = DOMAIN.match(text, at)
        if domain and start < at:
            done = domain.end()
            yield Span("email", start, done)
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind, each kind from left to right."""
    found = list(_emails(text))
    found += [Span("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    found += [Span("card", *m.span()) for m in CARD.finditer(text)
              if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# Windows --------------------------------------------------------------------

def character_classes() -> np.ndarray:
    """Class of each ASCII character: one for digits, two for letters, one for each sign."""
    table, following = np.zeros(128, np.int64), 5
    for c in range(128):
        if chr(c).isdigit():
            table[c] = 1
        elif chr(c).isalpha():
            table[c] = 2 + chr(c).isupper()
        elif chr(c).isspace():
            table[c] = 4
        elif c > 32:
            table[c], following = following, following + 1
    return table


CLASSES = character_classes()
TAGS = 1 + 2 * len(KINDS)  # outside, then beginning and inside of each kind


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(codes < 128, CLASSES[np.minimum(codes, 127)], 2)


def windows(text: str) -> list[int]:
    """Starts of the windows that cover every trigger with a margin; a long stretch has overlapping ones."""
    starts, covered = [], -1
    for m in TRIGGER.finditer(text):
        at = m.start()
        if at + MARGIN > covered:
            start = starts[-1] + WINDOW - OVERLAP if starts and at - MARGIN <= covered else max(0, at - MARGIN)
            starts.append(start)
            covered = start + WINDOW
    return starts


def tags_of(spans: list[Span], start: int, length: int = WINDOW) -> np.ndarray:
    """Tags of one window; of overlapping spans the one listed first counts."""
    tags = np.zeros(length, np.int64)
    for s in reversed(spans):
        a, b = max(s.start - start, 0), min(s.end - start, length)
        if a < b:
            tags[a:b] = 2 + 2 * KINDS.index(s.kind)
            if s.start >= start:
                tags[a] -= 1
    return tags


# Tagger ---------------------------------------------------------------------

def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _total(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights of both directions (input, recurrent, bias), of the output and of the tag transitions."""
    weights: dict[str, np.ndarray]
    hidden: int

    @classmethod
    def new(cls, hidden: int = 16, seed: int = 5) -> Tagger:
        rng = np.random.default_rng(seed)
        w = {}
        for way in "fb":
            w[f"x{way}"] = rng.normal(0, 0.2, (int(CLASSES.max()) + 1, 4 * hidden))
            w[f"h{way}"] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            w[f"c{way}"] = np.repeat([1.0, 0, 0, 0], hidden)
        w |= {"o": rng.normal(0, 0.2, (2 * hidden, TAGS)), "ob": np.zeros(TAGS), "t": np.zeros((TAGS, TAGS))}
        return cls({k: v.astype(np.float32) for k, v in w.items()}, hidden)

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """One direction over windows (window, place); returns hidden states and what the gradient needs."""
        h = c = np.zeros((len(x), self.hidden), np.float32)
        out, kept = np.zeros((x.shape[1], len(x), self.hidden), np.float32), []
        for t in range(x.shape[1]):
            gates = self.weights[f"x{way}"][x[:, t]] + h @ self.weights[f"h{way}"] + self.weights[f"c{way}"]
            f, i, o = np.split(_sigmoid(gates[:, :3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden:])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[t] = h
            kept.append((f, i, o, g, before, squashed, last))
        return out, kept

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Tag scores (place, window, tag)."""
        forward, kept_f = self._run(x, "f")
        backward, kept_b = self._run(x[:, ::-1], "b")
        both = np.concatenate([forward, backward[::-1]], axis=2)
        return both @ self.weights["o"] + self.weights["ob"], both, (kept_f, kept_b)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags (window, place)."""
        e = self.emissions(x)[0]
        score, back = e[0], []
        for t in range(1, len(e)):
            paths = score[:, :, None] + self.weights["t"]
            back.append(paths.argmax(axis=1))
            score = paths.max(axis=1) + e[t]
        tags = np.zeros((len(x), len(e)), np.int64)
        tags[:, -1] = score.argmax(axis=1)
        for t in range(len(e) - 2, -1, -1):
            tags[:, t] = back[t][np.arange(len(x)), tags[:, t + 1]]
        return tags

    def gradient(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the negative log-likelihood of the tags ``y``, per window."""
        e, both, (kept_f, kept_b) = self.emissions(x)
        steps, n, t = len(e), len(x), self.weights["t"]
        alpha, beta = np.zeros_like(e), np.zeros_like(e)
        alpha[0] = e[0]
        for k in range(1, steps):
            alpha[k] = _total(alpha[k - 1][:, :, None] + t, 1) + e[k]
        for k in range(steps - 2, -1, -1):
            beta[k] = _total(t + (e[k + 1] + beta[k + 1])[:, None, :], 2)
        whole = _total(alpha[-1], 1)
        d = np.exp(alpha + beta - whole[None, :, None])
        places, rows = np.arange(steps)[:, None], np.arange(n)[None, :]
        d[places, rows, y.T] -= 1
        pairs = np.exp(alpha[:-1, :, :, None] + t + (e[1:] + beta[1:])[:, :, None, :] - whole[None, :, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        grads = {"t": pairs / n, "o": np.einsum("tnh,tnk->hk", both, d) / n, "ob": d.sum((0, 1)) / n}
        back = d @ self.weights["o"].T / n
        grads |= self._through(x, "f", kept_f, back[:, :, :self.hidden])
        grads |= self._through(x[:, ::-1], "b", kept_b, back[::-1, :, self.hidden:])
        return grads

    def _through(self, x: np.ndarray, way: str, kept: list, back: np.ndarray) -> dict[str, np.ndarray]:
        wh = self.weights[f"h{way}"]
        gx, gh, gb = (np.zeros_like(self.weights[f"{k}{way}"]) for k in "xhc")
        dh = dc = np.zeros((len(x), self.hidden), np.float32)
        for t in range(len(kept) - 1, -1, -1):
            f, i, o, g, before, squashed, last = kept[t]
            dh = dh + back[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            gates = np.concatenate([dc * before * f * (1 - f), dc * g * i * (1 - i), dh * squashed * o * (1 - o),
                                    dc * i * (1 - g ** 2)], axis=1)
            np.add.at(gx, x[:, t], gates)
            gh += last.T @ gates
            gb += gates.sum(0)
            dh, dc = gates @ wh.T, dc * f
        return {f"x{way}": gx, f"h{way}": gh, f"c{way}": gb}


def train_tagger(x: np.ndarray, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.02,
                 seed: int = 5) -> Tagger:
    """Fit a tagger to windows of character classes and their tags with Adam."""
    model, rng = Tagger.new(seed=seed), np.random.default_rng(seed)
    state = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    steps, step = max(1, epochs * -(-len(x) // batch)), 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for low in range(0, len(x), batch):
            step += 1
            part = order[low:low + batch]
            grads = model.gradient(x[part], y[part])
            length = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
            for k, g in grads.items():
                m, v = state[k]
                g = g * min(1, 5 / (length + 1e-9))
                m[:] = 0.9 * m + 0.1 * g
                v[:] = 0.99 * v + 0.01 * g * g
                size = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                model.weights[k] -= (size * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return model


def tagged_spans(texts: list[str], model: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text, from left to right."""
    places = [(i, s) for i, text in enumerate(texts) for s in windows(text)]
    joined: list[dict[int, tuple[int, int]]] = [{} for _ in texts]
    for low in range(0, len(places), WINDOWS_AT_ONCE):
        part = places[low:low + WINDOWS_AT_ONCE]
        x = np.full((len(part), WINDOW), 4)
        for row, (i, s) in enumerate(part):
            codes = encode(texts[i][s:s + WINDOW])
            x[row, :len(codes)] = codes
        tags = model.decode(x)
        for (i, s), found in zip(part, tags, strict=True):
            _join(joined[i], found, s, len(texts[i]))
    return [_read(tags) for tags in joined]


def _join(tags: dict[int, tuple[int, int]], window: np.ndarray, start: int, length: int) -> None:
    """Take the tags of a window where it sees further to both sides than the windows before."""
    for k, tag in enumerate(window[:length - start].tolist()):
        room = min(k, WINDOW - 1 - k)
        if tags.get(start + k, (-1, 0))[0] < room:
            tags[start + k] = (room, tag)


def _read(tags: dict[int, tuple[int, int]]) -> list[Span]:
    spans: list[Span] = []
    for at in sorted(tags):
        tag = tags[at][1]
        if tag:
            kind = KINDS[(tag - 1) // 2]
            if tag % 2 == 0 and spans and spans[-1].end == at and spans[-1].kind == kind:
                spans[-1] = spans[-1]._replace(end=at + 1)
            elif tag % 2:
                spans.append(Span(kind, at, at + 1))
    return spans


def plausible(span: Span, text: str) -> bool:
    """A tagged span must have what its kind cannot do without."""
    part = text[span.start:span.end]
    return "@" in part[1:-1] if span.kind == "email" else len(_digits(part)) >= {"ip": 4, "card": 12, "phone": 7}[span.kind]


def fit_tagger(docs: DataFrame, most: int = SAMPLE) -> Tagger | None:
    """Train on at most ``most`` different windows of the documents, chosen by hash; None if no window has a span."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Classes and tags of a window after their hash, so that the first in order are a random choice. The first
        # of all tasks are among the first of each, and copies count once.
        first: set[bytes] = set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                spans = pattern_spans(text)
                for start in windows(text):
                    part = encode(text[start:start + WINDOW])
                    codes = np.pad(part, (0, WINDOW - len(part)), constant_values=4)
                    window = np.concatenate([codes, tags_of(spans, start)]).astype(np.uint8).tobytes()
                    first.add(xxhash.xxh64_digest(window) + window)
                    if len(first) > 2 * most:
                        first = set(nsmallest(most, first))
        yield pa.RecordBatch.from_arrays([pa.array(nsmallest(most, first), pa.binary())], ["window"])
    found = (docs.select("text").filter(F.col("text").rlike(POSSIBLE))
             .mapInArrow(label, "window binary").distinct().withColumn("all", F.lit(0)))
    # Ranked on the executors, so that the driver gets no more than the sample however many tasks there are.
    rows = top_k_per_group(found, ["all"], [F.col("window")], most).collect()
    sample = np.array([np.frombuffer(w, np.uint8, offset=8) for w in sorted(bytes(r["window"]) for r in rows)], np.int64)
    if not sample.size or not sample[:, WINDOW:].any():
        return None
    return train_tagger(sample[:, :WINDOW], sample[:, WINDOW:])


def all_spans(texts: list[str], model: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those of the tagger where the patterns found none."""
    tagged = tagged_spans(texts, model) if model else [[]] * len(texts)
    found = []
    for text, more in zip(texts, tagged, strict=True):
        base = pattern_spans(text)
        found.append((base, apart([s for s in more if plausible(s, text)], base)))
    return found


def find_personal_data(text: Column, model: Tagger | None) -> Column:
    """``base`` and ``added`` spans of each text; a null text has none."""
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return found_array(texts, POSSIBLE, lambda part: all_spans(part, model))
    return find(text)


def redact(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """Replace each span in ``text`` by its kind in square brackets; other columns, nulls and clean texts stay.

    Overlapping spans are replaced together, under the kind of the first.
    """
    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        hit = pc.fill_null(pc.match_substring_regex(texts, POSSIBLE), False)
        part = texts.filter(hit).to_pylist()
        clean = [_replace(t, b + a) for t, (b, a) in zip(part, all_spans(part, model), strict=True)]
        return pc.replace_with_mask(texts, hit, pa.array(clean, texts.type))
    return docs.withColumn("text", redacted("text"))


def _replace(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            parts += [text[done:s.start], f"[{s.kind.upper()}]"]
        done = max(done, s.end)
    return "".join(parts) + text[done:]
