"""How document filters interact: what each removes in any order, and its fair share.

Every document has a set of filters that it fails. Counted by that set, the
whole table comes down to a few numbers for each part, from which follows how
many documents any coalition of filters removes together. A filter's removals at
a step are the difference between two such coalitions, so no order of filters is
ever run.

The Shapley value of a filter is the solution of a least squares problem: the
additive shares that come closest to what the coalitions remove, weighted by the
Shapley kernel, and that add up to what all filters remove. Its normal equations
depend on the number of filters only. They are solved once in exact fractions,
which gives whole-number factors for the coalitions.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.text import let, words

FILTERS = "ABCDE"
MEASURES = ("n", "good", "toxic")


def shapley_factors(filters: int) -> list[list[int]]:
    """For each filter and coalition (a bit set), the factor of its removals in ``filters!`` times the Shapley value."""
    everyone = (1 << filters) - 1
    weights = {s: Fraction(filters - 1, comb(filters, k) * k * (filters - k))
               for s in range(1, everyone) for k in [s.bit_count()]}
    has = lambda s, i: s >> i & 1
    # Stationary point of the weighted squares plus a multiplier for the sum of all shares.
    system = [[sum(w for s, w in weights.items() if has(s, i) and has(s, j)) for j in range(filters)] + [Fraction(1)]
              for i in range(filters)] + [[Fraction(1)] * filters + [Fraction(0)]]
    given = [[weights.get(s, Fraction(0)) * has(s, i) for s in range(everyone + 1)] for i in range(filters)]
    given.append([Fraction(int(s == everyone)) for s in range(everyone + 1)])
    shares = _solve(system, given)[:filters]
    return [[int(x * factorial(filters)) for x in row] for row in shares]


def _solve(system: list[list[Fraction]], given: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination for several right-hand sides."""
    rows = [a + b for a, b in zip(system, given, strict=True)]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        rows = [r if i == k else [x - r[k] * y for x, y in zip(r, rows[k], strict=True)] for i, r in enumerate(rows)]
    return [r[len(system):] for r in rows]


def text_failures(text: Column) -> Column:
    """Bit set of the filters that a text fails by itself; a null text is empty.

    A: under 100 words; B: under 80 % of the words are different; C: over 10 % of
    the characters are capitals A-Z; D: one of ``#$%&*|`` occurs.
    """
    def bits(t: Column) -> Column:
        counts = let(words(t), lambda ws: F.struct(F.size(ws).alias("n"), F.size(F.array_distinct(ws)).alias("once")))
        fails = let(counts, lambda c: F.when(c["n"] < 100, 1).otherwise(0)
                    + F.when(F.lit(100) * c["once"] < F.lit(80) * c["n"], 2).otherwise(0))
        capitals = F.length(t) - F.length(F.translate(t, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
        return (fails + F.when(F.lit(100).cast("long") * capitals > F.lit(10) * F.length(t), 4).otherwise(0)
                + F.when(t.rlike("[#$%&*|]"), 8).otherwise(0))
    return let(F.coalesce(text, F.lit("")), bits)


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: documents by language and the set of filters that they fail.

    Filter E fails a document whose text a smaller ``doc_id`` has too, in any
    language; documents without an id come after all others, and rows that repeat
    an id do not fail for each other. A null language is the part ``''``. A
    document is good or toxic if any of its labels says so.
    """
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id")).alias("doc"),
                       F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("same"),
                       text_failures(F.col("text")).alias("fails"))
    kinds = ["same", "part", "fails", "good", "toxic"]
    marked = (rows.join(marks, F.col("doc.id") == F.col("labelled"), "left")
              .withColumns({m: F.coalesce(m, F.lit(0)) for m in ("good", "toxic")})
              .groupBy("doc", *kinds).agg(F.count(F.lit(1)).alias("n")))
    # However many copies a text has, few rows are left of them: one for each language and label.
    texts = marked.groupBy(*kinds).agg(F.sum("n").alias("n"), F.min(F.struct("doc", "n")).alias("first"))
    lowest = texts.groupBy(F.col("same").alias("text")).agg(F.min("first.doc").alias("lowest"))
    firsts = F.when(F.col("first.doc") == F.col("lowest"), F.col("first.n")).otherwise(0)
    split = (texts.join(lowest, F.col("same") == F.col("text"))
             .select("part", "good", "toxic", F.inline(F.array(
                 F.struct("fails", firsts.alias("n")),
                 F.struct((F.col("fails") + 16).alias("fails"), (F.col("n") - firsts).alias("n"))))))
    return (split.filter(F.col("n") > 0).groupBy("part", "fails")
            .agg(F.sum("n").alias("n"), *[F.sum(F.col(m) * F.col("n")).alias(m) for m in ("good", "toxic")]))


def coalition_removals(counts: DataFrame, filters: int) -> DataFrame:
    """One row per part: ``total``, ``alone`` (by filter) and, for each coalition, the documents it removes.

    ``n, good, toxic`` are arrays over all bit sets of filters.
    """
    coalitions = F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))).alias("coalition")
    removed = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    each = (counts.select("*", coalitions).groupBy("part", "coalition")
            .agg(F.sum("n").alias("total"), F.sum(F.when(F.col("fails") == F.col("coalition"), F.col("n")).otherwise(0)).alias("only"),
                 *[F.sum(F.when(removed, F.col(m)).otherwise(0)).alias(m) for m in MEASURES]))
    table = each.groupBy("part").agg(F.max("total").alias("total"), F.sort_array(F.collect_list(
        F.struct("coalition", "only", *MEASURES))).alias("t"))
    return table.select("part", "total", F.col("t.only").alias("only"), *[F.col(f"t.{m}").alias(m) for m in MEASURES])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effect of each filter at each step of every order, by language.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, quality, toxic``.
    Columns: ``part, filter_order, step``, then documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail the filter but were gone before),
    ``unique_fails`` (fail only this filter), ``good_lost`` and ``toxic_lost``
    (removed with that label), and ``shapley``, the filter's removals summed over
    all orders. An empty table has no parts and gives no rows.
    """
    k = len(FILTERS)
    table = coalition_removals(failure_counts(docs, labels), k)
    shares = F.array(*[reduce(lambda a, b: a + b, [F.get("n", F.lit(s)) * c for s, c in enumerate(row) if c])
                       for row in shapley_factors(k)])
    orders = table.withColumns({"shares": shares, "path": F.array().cast("array<int>")})
    for _ in range(k):
        left = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: ~F.array_contains("path", i))
        orders = orders.withColumn("next", F.explode(left)).withColumn("path", F.array_append("path", F.col("next")))
    letter = lambda i: F.substring(F.lit(FILTERS), i + 1, F.lit(1))
    steps = orders.select("*", F.array_join(F.transform("path", letter), "").alias("filter_order"),
                          F.posexplode("path").alias("at", "filter"))
    bit = lambda i: F.call_function("shiftleft", F.lit(1), i)
    before = F.aggregate(F.slice("path", F.lit(1), F.col("at")), F.lit(0), lambda s, i: s.bitwiseOR(bit(i)))
    steps = steps.withColumns({"before": before, "own": bit(F.col("filter"))})
    after = F.col("before").bitwiseOR(F.col("own"))
    lost = lambda m: F.get(m, after) - F.get(m, F.col("before"))
    return steps.select(
        "part", "filter_order", (F.col("at") + 1).alias("step"), (F.col("total") - F.get("n", after)).alias("kept"),
        lost("n").alias("removed"), (F.get("n", F.col("own")) - lost("n")).alias("redundant"),
        F.get("only", F.col("own")).alias("unique_fails"), lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"), F.get("shares", F.col("filter")).alias("shapley"))
