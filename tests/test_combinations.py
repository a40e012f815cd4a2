"""Combination counts equal plain counting, whatever the number of rows added up at a time."""

from collections import Counter
from itertools import combinations, product

from recordsmith.operators.combinations import combination_counts


def test_counts_equal_plain_counting(spark):
    values = {"a": ["x", "y"], "b": ["é"], "c": [], "d": ["1", "2"]}
    rows = [r for i, r in enumerate(product(["x", "y", "rare", None], ["é", "other", None], ["z", None], ["1", "2", None])) for _ in range(i % 4)]
    expected = Counter()
    for row in rows:
        items = [(values[n].index(v) + 2 if v in values[n] else 1) * 4 + c for c, (n, v) in enumerate(zip(values, row)) if v is not None]
        expected.update(g for k in (1, 2, 3) for g in combinations(items, k) if sum(i < 8 for i in g) <= 1)
    df = spark.createDataFrame(rows, "a string, b string, c string, d string").repartition(3)
    for at_once in (1, 1 << 17):
        assert {tuple(r["items"]): r["n"] for r in combination_counts(df, values, rows=at_once).collect()} == expected
