"""Search, set similarity join and filter audit against plain versions. All texts are made up for the tests."""

import random
import re
from collections import Counter
from itertools import permutations
from math import factorial, floor, log

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordsmith.llm import filter_audit, lexical_search, set_join
from recordsmith.llm import text as text_helpers

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")


def plain_search(docs, items, k):
    terms = [(i, Counter(TERM.findall(lower(t)))) for i, t in docs]
    terms = [(i, c) for i, c in terms if c]
    count, length = len(terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    found = []
    for item, text in items:
        asked = Counter(TERM.findall(lower(text)))
        scores = []
        for i, c in terms:
            m = 75 + 25 * c.total() * count // length
            scores.append((-sum(n * floor(1000 * log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t, n in asked.items()), i))
        found += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[0] and x[1] is not None)[:k])]
    return sorted(found)


def test_search_matches_plain_version(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"{w}{i}" for i in range(60) for w in ("Straße", "b", "É")] + ["a_b", "x-Y", "\x00n"]
    text = lambda n: " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=n))
    docs = [(i, text(rng.randint(1, 60))) for i in range(300)]
    docs += [(900 + i, docs[7][1]) for i in range(30)] + [(990, None), (991, ""), (992, "?! ."), (None, text(9)), (993, text(5000))]
    items = [(i, text(rng.randint(1, 9))) for i in range(12)] + [(20, None), (21, "unseen"), (22, docs[7][1])]
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 5)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("at", F.lit(1))
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search_items(frame, asked, 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 20)
    assert lexical_search.search_items(frame.limit(0), asked, 20).count() == 0
    assert lexical_search.search_items(frame, asked.limit(0), 20).count() == 0


def plain_sets(texts):
    split = lambda t: lower(t).encode().split()
    return [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(split, texts)]


def plain_groups(rows):
    sets, group = plain_sets(t for _, t in rows), [i for i, _ in rows]
    near = lambda a, b: a and 100 * len(a & b) >= 85 * len(a | b)
    links = [(a, b) for a in range(len(rows)) for b in range(a) if near(sets[a], sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return sorted((i, len(s), g) for (i, _), s, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("limits", [(400, 1 << 22, 0.85), (6, 1 << 22, 0.85), (6, 1 << 22, 0.0), (400, 300, 0.5)],
                         ids=["small nodes", "branching", "blocks", "heavy sets"])
def test_set_join_matches_all_pairs(spark, monkeypatch, limits):
    for name, value in zip(("SMALL_NODE", "SMALL_WEIGHT", "THINNED"), limits, strict=True):
        monkeypatch.setattr(set_join, name, value)
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    common = [f"shared{i}" for i in range(30)]
    for k in range(12):
        base = [f"w{rng.randint(0, 900)}" for _ in range(rng.randint(8, 150))] + common * (k % 3 == 0)
        for _ in range(rng.choice([1, 2, 3, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"new{rng.randint(0, 99)}"
            texts.append(rng.choice([" ", "\t"]).join(copy))
    ids = rng.sample(range(5000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("tokens", F.lit(0))
    got = set_join.set_duplicates(docs, 5, 85)
    assert sorted(map(tuple, got.collect())) == plain_groups(rows)


def test_set_join_of_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(3, "a b c"), (3, "a b c"), (1, "A b c"), (None, "a b c"), (None, "x")], "doc_id long, text string")
    got = set_join.set_duplicates(docs, 5, 85)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [(3, 1, 1), (3, 1, 1), (1, 1, 1), (None, 1, 1), (None, 1, None)]))
    assert set_join.set_duplicates(docs.limit(0), 5, 85).count() == 0


def test_words_are_hashed_alike_in_blocks_of_any_size(monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aB é.\x00 ", k=rng.randint(0, 40))) for _ in range(60)] + [None, "", "x" * 300, "y" * 64, "z"]
    for table in (text_helpers.TERM_BYTES, text_helpers.WORD_BYTES):
        whole = text_helpers.hashed_words(pa.array(texts), 3, table)
        for size in (1, 7, 64):
            monkeypatch.setattr(text_helpers, "BLOCK", size)
            for a, b in zip(whole, text_helpers.hashed_words(pa.array(texts), 3, table), strict=True):
                assert np.array_equal(a, b)
            monkeypatch.undo()
    counts = np.diff(text_helpers.hashed_words(pa.array(texts), table=text_helpers.WORD_BYTES)[1])
    assert counts.tolist() == [len((t or "").split()) for t in texts]


def plain_audit(docs, labels):
    parts = {lang or "" for *_, lang in docs}
    fails = []
    for i, t, lang in docs:
        t = t or ""
        w = t.split()
        bad = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
               "D": bool(re.search("[#$%&*|]", t)), "E": any((u or "") == t and j < i for j, u, _ in docs)}
        fails.append((i, lang or "", {f for f in bad if bad[f]}))
    rows, removed = [], Counter()
    for part in parts:
        own = [(i, f) for i, p, f in fails if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order):
                gone = [i for i, fs in left if f in fs]
                left = [x for x in left if f not in x[1]]
                removed[part, f] += len(gone)
                lost = lambda k: sum(labels.get(i, (0, 0))[k] == 1 for i in gone)
                rows.append([part, "".join(order), step + 1, len(left), len(gone), sum(f in fs for _, fs in own) - len(gone),
                             sum(fs == {f} for _, fs in own), lost(0), lost(1)])
    return sorted(r + [removed[r[0], r[1][r[2] - 1]]] for r in rows)


def test_audit_matches_filters_run_in_every_order(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["lorem", "IPSUM", "dolor", "a#b", *[f"w{i}" for i in range(400)]])
    texts = [" ".join(word() for _ in range(rng.choice([5, 99, 100, 180]))) for _ in range(60)] + [None, "", "A" * 9]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in rng.sample(range(1000), 150)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in docs[::2]}
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string").withColumn("good", F.lit(1)),
        spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int"))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                           "toxic_lost", "shapley"]
    assert sorted(map(list, got.collect())) == plain_audit(docs, labels)


def test_shapley_factors_equal_the_mean_over_orders():
    for k in range(2, 7):
        rng = random.Random(k)
        worth = [0] + [rng.randint(-50, 50) for _ in range(2**k - 1)]
        total = [0] * k
        for order in permutations(range(k)):
            seen = 0
            for i in order:
                total[i] += worth[seen | 1 << i] - worth[seen]
                seen |= 1 << i
        assert [sum(c * w for c, w in zip(row, worth, strict=True)) for row in filter_audit.shapley_factors(k)] == total
        assert sum(total) == factorial(k) * worth[-1]
