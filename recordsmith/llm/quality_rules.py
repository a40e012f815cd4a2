"""Quality rules for documents: a few fixed limits, then a learned decision list.

The decision list is learned by sequential covering. Each rule is a conjunction
of thresholds on text statistics that marks documents labelled poor. A rule is
grown threshold by threshold on one part of the labelled documents, shortened
on the other part, and kept if it is precise there; the documents it covers are
set aside and the next rule is learned. The list becomes an ordered conditional
column expression, so judging documents stays inside Spark's own operators.

Learning reads counts only: each step is one aggregation over the labelled
statistics, whatever their number, and returns a row per feature and threshold.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.llm.text import SPACES, let, words

FEATURES = ("word_length", "symbol_share", "repeat_share", "distinct_share", "line_repeat_share", "line_words")
POSITION_BITS = 31  # a text has fewer places than that
VERDICT = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
Columns = Callable[[str], Column]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""
    feature: str
    above: bool
    threshold: float

    def column(self, of: Columns = F.col) -> Column:
        value = of(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a document that a rule covers is poor, one that none covers is good."""
    rules: tuple[tuple[Condition, ...], ...]

    def good(self, of: Columns = F.col) -> Column:
        """The verdict over features that ``of`` gives by name."""
        if not self.rules:
            return F.lit(True)
        chain = reduce(lambda done, rule: done.when(covers(rule, of), F.lit(False)), self.rules[1:],
                       F.when(covers(self.rules[0], of), F.lit(False)))
        return chain.otherwise(F.lit(True))


def covers(rule: tuple[Condition, ...], of: Columns = F.col) -> Column:
    return reduce(lambda a, b: a & b, [c.column(of) for c in rule])


def _repeated_words(ws: Column, windows: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice.

    ``windows`` has the hash of the window at each place. They are first sorted by
    the upper bits of the hash with the place in the lower bits; only windows
    that meet another there are compared in full.
    """
    low = (1 << POSITION_BITS) - 1
    packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))
    near = lambda a, b: F.coalesce(F.shiftrightunsigned(a.bitwiseXOR(b), POSITION_BITS) == 0, F.lit(False))
    maybe = let(packed, lambda s: F.filter(s, lambda x, i: near(x, F.get(s, i + 1)) | near(x, F.get(s, i - 1))))
    full = F.sort_array(F.transform(maybe, lambda x: let(
        x.bitwiseAND(F.lit(low)).cast("int"), lambda i: F.struct(F.get(windows, i).alias("hash"), i.alias("at")))))
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    twins = let(full, lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))
    starts = F.sort_array(F.transform(twins, lambda x: x["at"]))
    return let(starts, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
        F.lit(0), lambda a, b: a + b))


def _windows(ws: Column) -> Column:
    """Counts over the three-word windows: ``n``, ``once`` (different ones) and ``repeated`` words."""
    hashes = F.when(F.size(ws) >= 3, F.slice(F.transform(
        ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2))), F.lit(1), F.size(ws) - 2)) \
        .otherwise(F.array().cast("array<bigint>"))
    return let(hashes, lambda h: let(F.size(F.array_distinct(h)), lambda once: F.struct(
        F.size(h).alias("n"), once.alias("once"),
        F.when(once == F.size(h), F.lit(0)).otherwise(_repeated_words(ws, h)).alias("repeated"))))


def text_statistics(text: Column) -> Column:
    """Counts of a text as a struct of longs; a null or empty text has zeros.

    ``n_words, word_chars, n_symbols, n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words in
    three-word windows found twice or more), ``n_windows`` and ``n_distinct_windows``.
    """
    has_word = lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0

    def counts(t: Column) -> Column:
        lines = let(F.filter(F.split(t, "\n"), has_word),
                    lambda ls: F.struct(F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("once")))
        parts = let(words(t), lambda ws: F.struct(F.size(ws).alias("n"), F.length(F.array_join(ws, "")).alias("chars"),
                                                  _windows(ws).alias("windows")))
        return let(F.struct(parts.alias("w"), lines.alias("l")), lambda x: F.struct(*[c.cast("long").alias(n) for n, c in {
            "n_words": x["w"]["n"], "word_chars": x["w"]["chars"],
            "n_symbols": F.regexp_count(t, F.lit("[#*$%&|<>]")),
            "n_lines": x["l"]["all"], "n_dup_lines": x["l"]["all"] - x["l"]["once"],
            "n_repeat_words": x["w"]["windows"]["repeated"], "n_windows": x["w"]["windows"]["n"],
            "n_distinct_windows": x["w"]["windows"]["once"]}.items()]))
    return let(F.coalesce(text, F.lit("")), counts)


def features(of: Columns) -> dict[str, Column]:
    """The shares that rules compare, from the counts of ``text_statistics``; zero where a whole is zero."""
    share = lambda part, whole: F.coalesce(F.try_divide(of(part), of(whole)), F.lit(0.0)).cast("double")
    return {
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "distinct_share": share("n_distinct_windows", "n_windows"),
        "line_repeat_share": share("n_dup_lines", "n_lines"),
        "line_words": share("n_words", "n_lines"),
    }


def base_failed(of: Columns = F.col, least_words: int = 50, most_repeated: int = 50) -> Column:
    """Too few words, or more than ``most_repeated`` percent of the words in repeated windows."""
    return (of("n_words") < least_words) | (100 * of("n_repeat_words") > most_repeated * of("n_words"))


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, thresholds: int = 40,
                precision: float = 0.8, least_covered: int = 5) -> DecisionList:
    """Learn a decision list from ``doc_id``, the feature columns and ``good`` (boolean).

    Rows without a label are ignored; with no poor document the list is empty
    and keeps everything. A rule must reach ``precision`` on the rows it was not
    grown on, and cover ``least_covered`` poor documents there.
    """
    session.checkpoint_root(labelled.sparkSession)
    rows = (labelled.filter(F.col("good").isNotNull())
            .select(*FEATURES, F.col("good"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held")).checkpoint())
    steps = [i / thresholds for i in range(1, thresholds)]
    cuts = rows.groupBy("good").agg(*[F.percentile_approx(f, steps, 10000).alias(f) for f in FEATURES]).collect()
    cuts = {f: _midpoints(sorted({v for r in cuts for v in r[f] or []})) for f in FEATURES}
    rules: list[tuple[Condition, ...]] = []
    while len(rules) < most_rules:
        left = rows.filter(DecisionList(tuple(rules)).good())
        rule = _prune(left.filter("held"), _grow(left.filter("not held"), cuts, most_conditions),
                      precision, least_covered)
        if not rule:
            break
        rules.append(rule)
    return DecisionList(tuple(rules))


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> tuple[Condition, ...]:
    """Add the condition with the largest information gain until no good document is covered."""
    rule: tuple[Condition, ...] = ()
    while len(rule) < most:
        inside = rows.filter(covers(rule)) if rule else rows
        place = F.array(*[F.struct(F.lit(f).alias("feature"), _bin(F.col(f), cuts[f]).alias("bin")) for f in FEATURES])
        counts = (inside.select("good", F.explode(place).alias("p")).groupBy("p.feature", "p.bin")
                  .agg(F.count_if(~F.col("good")).alias("poor"), F.count(F.lit(1)).alias("n")).collect())
        poor, n = (sum(r[k] for r in counts if r["feature"] == FEATURES[0]) for k in ("poor", "n"))
        if poor in (0, n):
            break
        best = max(_candidates(counts, cuts, poor, n), default=None, key=lambda x: x[0])
        if best is None or best[0] <= 0:
            break
        rule += (best[1],)
    return rule


def _midpoints(values: list[float]) -> list[float]:
    return [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]


def _bin(value: Column, cuts: list[float]) -> Column:
    """How many of the thresholds the value exceeds."""
    listed = F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>")
    return F.size(F.filter(listed, lambda c: c < value))


def _candidates(counts: list, cuts: dict[str, list[float]], poor: int, n: int):
    """Gain and condition for both sides of every threshold; a value in bin k exceeds the first k thresholds."""
    for f in FEATURES:
        bins = {r["bin"]: (r["poor"], r["n"]) for r in counts if r["feature"] == f}
        below_poor = below = 0
        for k, cut in enumerate(cuts[f]):
            below_poor += bins.get(k, (0, 0))[0]
            below += bins.get(k, (0, 0))[1]
            for above, p, m in ((False, below_poor, below), (True, poor - below_poor, n - below)):
                if p:
                    yield p * (log2(p / m) - log2(poor / n)), Condition(f, above, cut)


def _prune(rows: DataFrame, rule: tuple[Condition, ...], precision: float, least: int) -> tuple[Condition, ...]:
    """The beginning of the rule that tells poor from good best on rows it was not grown on, or nothing."""
    if not rule:
        return ()
    heads = [rule[:k] for k in range(1, len(rule) + 1)]
    got = rows.agg(*[F.count_if(covers(h) & (F.col("good") == want)).alias(f"{k}_{want}")
                     for k, h in enumerate(heads) for want in (False, True)]).first()
    scored = [(got[f"{k}_False"], got[f"{k}_True"], h) for k, h in enumerate(heads)]
    fit = [(p - g, h) for p, g, h in scored if p >= least and p >= precision * (p + g)]
    return max(fit, key=lambda x: x[0])[1] if fit else ()


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts and the features of every document row, computed once and checkpointed."""
    session.checkpoint_root(docs.sparkSession)
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    return stats.withColumns(features(F.col)).checkpoint()


def _learned(stats: DataFrame, labels: DataFrame) -> DecisionList:
    """Rules from the labelled documents that pass the fixed limits; of two labels the worse counts."""
    good = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    return learn_rules(stats.filter(~base_failed()).join(good, "doc_id"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document row: ``doc_id``, main counts, ``base_failed``, ``kept``, other counts and features.

    A null text counts as empty and fails for its length. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 poor); it may be empty.
    """
    stats = document_statistics(docs)
    judged = stats.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & _learned(stats, labels).good()})
    return judged.select(*VERDICT, *[c for c in judged.columns if c not in VERDICT])


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass; columns stay. A row is judged by its text alone, so no text is shuffled."""
    rules = _learned(document_statistics(docs), labels)
    passes = lambda s: let(F.struct(*[c.alias(n) for n, c in features(s.getField).items()]),
                           lambda f: ~base_failed(s.getField) & rules.good(f.getField))
    return docs.filter(let(text_statistics(F.col("text")), passes))
