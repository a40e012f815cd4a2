"""Secrets in texts: fixed patterns, and formats learned from the secrets that they find.

Each kind of secret has a probabilistic automaton inferred from labelled
examples: their prefix tree is built over character classes, and states whose
continuations do not differ significantly are merged. Every other long token is
then scored by its likelihood under each format; one as likely as the learned
examples is reported as that kind. Long words can be as likely as random letters,
so tokens that are no secrets have a format too, and a secret must fit its own much better.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from heapq import nsmallest
from math import log, log2, sqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.spans import FOUND, Span, apart, found_array
from recordsmith.operators.sequence import top_k_per_group

KINDS = ("assign", "access", "hex")
KEYWORD = "(password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(KEYWORD + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("(?<![0-9a-f])[0-9a-f]{16,}")
# Characters and least length are those of assigned secrets; dots around a token are not part of it.
TOKEN = re.compile("[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{10,}[A-Za-z0-9+/_=-]")
PART = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}+(?=\.)|(?<=\.)[A-Za-z0-9+/_=-]{12,}")
POSSIBLE = "[A-Za-z0-9+/_.=-]{12}"
ORDINARY = "ordinary"
EXAMPLES = 400
ORDINARY_SHARE = 8  # ordinary tokens are more varied, so as many times more of them are learned from
CLEARLY = 10.0  # bits: how much likelier a secret is under its format than as an ordinary token
CLASSES = 12  # symbols of a token, and its end
SIGNIFICANCE = 0.01
UNSEEN = 1e-3


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind, each kind from left to right."""
    return ([Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
            + [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
            + [Span("hex", *m.span()) for m in HEX.finditer(text)])


def secret_part(text: str, span: Span) -> str:
    """The credential itself, without the name it is assigned to."""
    part = text[span.start:span.end]
    return ASSIGN.match(part)[2] if span.kind == "assign" else part


def symbols(token: str) -> str:
    """The token by classes: digits, letters that are hexadecimal digits or not, by case; signs stay."""
    return "".join("0" if "0" <= c <= "9" else "a" if "a" <= c <= "f" else "g" if "g" <= c <= "z"
                   else "A" if "A" <= c <= "F" else "G" if "G" <= c <= "Z" else c for c in token)


@dataclass
class Format:
    """A probabilistic automaton: next state and count by state and symbol, and how often each state ends."""
    moves: dict[int, dict[str, tuple[int, int]]]
    ends: dict[int, int]
    least: float = 0.0

    def likelihood(self, token: str) -> float:
        """Mean log2 probability of the symbols and the end; a symbol never seen there has a small one."""
        state, total, word = 0, 0.0, symbols(token)
        for c in word:
            moves = self.moves.get(state, {})
            visits = self.ends.get(state, 0) + sum(n for _, n in moves.values())
            if c not in moves:
                return (total + log2(UNSEEN) * (len(word) + 1)) / (len(word) + 1)
            state, n = moves[c]
            total += log2((n + 1) / (visits + CLASSES))
        visits = self.ends.get(state, 0) + sum(n for _, n in self.moves.get(state, {}).values())
        total += log2((self.ends.get(state, 0) + 1) / (visits + CLASSES))
        return total / (len(word) + 1)


def infer_format(examples: list[str]) -> Format:
    """Merge compatible states of the examples' prefix tree, from the root outwards."""
    moves: dict[int, dict[str, list[int]]] = defaultdict(dict)
    ends: dict[int, int] = defaultdict(int)
    size = 1
    for word in map(symbols, examples):
        state = 0
        for c in word:
            if c not in moves[state]:
                moves[state][c] = [size, 0]
                size += 1
            moves[state][c][1] += 1
            state = moves[state][c][0]
        ends[state] += 1

    visits = lambda s: ends[s] + sum(n for _, n in moves[s].values())

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > sqrt(0.5 * log(2 / SIGNIFICANCE)) * (1 / sqrt(n) + 1 / sqrt(m))

    def compatible(a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = visits(a), visits(b)
            if not n or not m:
                continue
            if differ(ends[a], n, ends[b], m):
                return False
            for c in {*moves[a], *moves[b]}:
                to, other = moves[a].get(c, (None, 0)), moves[b].get(c, (None, 0))
                if differ(to[1], n, other[1], m):
                    return False
                if to[0] is not None and other[0] is not None:
                    waiting.append((to[0], other[0]))
        return True

    def fold(into: int, tree: int) -> None:
        waiting = [(into, tree)]
        while waiting:
            into, tree = waiting.pop()
            ends[into] += ends[tree]
            for c, (to, n) in moves[tree].items():
                if c in moves[into]:
                    moves[into][c][1] += n
                    waiting.append((moves[into][c][0], to))
                else:
                    moves[into][c] = [to, n]

    settled = [0]
    while True:
        edge = next(((s, c, to) for s in settled for c, (to, _) in sorted(moves[s].items()) if to not in settled), None)
        if edge is None:
            break
        state, c, candidate = edge
        match = next((s for s in settled if compatible(s, candidate)), None)
        if match is None:
            settled.append(candidate)
        else:
            moves[state][c][0] = match
            fold(match, candidate)
    return Format({s: {c: (to, n) for c, (to, n) in moves[s].items()} for s in settled}, {s: ends[s] for s in settled})


def fit_formats(docs: DataFrame, examples: int = EXAMPLES) -> dict[str, Format]:
    """A format for each kind that has examples, and one for ordinary tokens.

    Each is learned from at most ``examples`` different tokens, the ordinary one from eight
    times as many, chosen by hash. A fifth of them is held back to set how likely a token must be.
    """
    def place(token: str) -> int:
        """As ``xxhash64`` orders tokens, so that the chosen ones do not depend on batches."""
        return (xxhash.xxh64_intdigest(token, 42) + (1 << 63)) % (1 << 64)

    @F.arrow_udf("array<struct<kind: string, token: string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        ordinary: set[str] = set()
        rows: list[list[dict[str, str]]] = []
        for text in texts.to_pylist():
            base = pattern_spans(text or "")
            rows.append([{"kind": s.kind, "token": secret_part(text, s)} for s in base])
            ordinary.update(text[s.start:s.end] for s in apart((Span(ORDINARY, *m.span()) for m in TOKEN.finditer(text or "")), base))
        if rows:
            rows[0] += [{"kind": ORDINARY, "token": t} for t in nsmallest(examples * ORDINARY_SHARE, ordinary, key=place)]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("token", pa.string())])))
    found = docs.select(F.inline(labelled("text"))).distinct()
    rows = (top_k_per_group(found, ["kind"], [F.xxhash64("token"), F.col("token")], examples * ORDINARY_SHARE)
            .filter((F.col("kind") == ORDINARY) | (F.col("rank") <= examples)).collect())
    formats = {}
    for kind in sorted({r["kind"] for r in rows}):
        tokens = [r["token"] for r in sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["rank"])]
        if kind == ORDINARY:
            tokens = [form for t in tokens for form in (t, t.upper())]  # any word can stand in a heading
        held = tokens[:len(tokens) // 5] or tokens
        formats[kind] = infer_format(tokens[len(tokens) // 5:])
        formats[kind].least = float(np.quantile([formats[kind].likelihood(t) for t in held], 0.05))
    return formats


def learned_spans(text: str, formats: dict[str, Format], taken: list[Span]) -> list[Span]:
    """Tokens apart from the taken spans that fit a learned format, as the kind they fit best.

    A token with dots is tried whole, then by its parts. One that could well be
    an ordinary token is none.
    """
    found: list[Span] = []
    ordinary = formats.get(ORDINARY)
    secrets = {kind: f for kind, f in formats.items() if kind != ORDINARY}
    for tokens in (TOKEN, PART):
        fitting = []
        for m in tokens.finditer(text):
            fits = [(score - f.least, kind, score) for kind, f in secrets.items() if (score := f.likelihood(m[0])) >= f.least]
            if fits:
                _, kind, score = max(fits)
                if not ordinary or (score - ordinary.likelihood(m[0])) * (len(m[0]) + 1) >= CLEARLY:
                    fitting.append(Span(kind, *m.span()))
        found += apart(fitting, taken + found)
    return sorted(found, key=lambda s: s.start)


def find_secrets(text: Column, formats: dict[str, Format]) -> Column:
    """``base`` and ``added`` spans of each text; a null text has none."""
    def find(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        bases = [pattern_spans(t) for t in texts]
        return [(base, learned_spans(t, formats, base)) for t, base in zip(texts, bases, strict=True)]

    @F.arrow_udf(FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return found_array(texts, POSSIBLE, find)
    return scan(text)
