"""Operators that compare documents or learn from them. All texts are made up for the tests."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from recordsmith.llm import language_id, mixing, simhash, toxicity


def plain_print(text):
    ws = (text or "").encode().lower().split()
    if not ws:
        return 0
    grams = [b" ".join(ws[i:i + 3]) for i in range(max(1, len(ws) - 2))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs_of):
    rng = random.Random(9)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(rng.randint(1, 150))] for _ in range(40)]
    texts = [None, "", "A b", "a B"]
    for ws in base:
        for _ in range(rng.choice([1, 1, 2, 8])):
            copy = list(ws)
            copy[rng.randrange(len(copy))] = rng.choice(["w1", copy[0]])
            texts.append(" ".join(copy))
    rows = [(7 * i % 1009, t, "s") for i, t in enumerate(texts)]
    prints = {i: plain_print(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
        if not changed:
            break
    docs = docs_of(rows)
    got = simhash.near_duplicates(docs, 3, 2).collect()
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    kept = simhash.drop_near_duplicates(docs.unionByName(docs).withColumn("text_key", F.lit(1)), 3, 2)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_fingerprint_of_several_blocks(monkeypatch):
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 8)
    rng = random.Random(4)
    for n in [*range(1, 60), 500]:
        text = " ".join(f"w{rng.randint(0, 99)}" for _ in range(n))
        assert simhash.fingerprint(text, 3) == plain_print(text)


def test_every_close_fingerprint_meets_a_home_anchor():
    rng = np.random.default_rng(3)
    home, guest = simhash.AnchorCode(0), simhash.AnchorCode(2)
    x = rng.integers(-2**63, 2**63 - 1, 500)
    y = x ^ (np.int64(1) << rng.integers(0, 63, 500)) ^ (np.int64(1) << rng.integers(0, 63, 500))
    row, anchor = simhash.anchors(x, home, 0)
    assert (row == np.arange(500)).all()
    row, guests = simhash.anchors(y, guest, 2)
    assert all(anchor[i] in set(guests[row == i].tolist()) for i in range(500))


def test_mix_reaches_targets(docs_of):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 60), f"s{rng.choice([0, 0, 0, 1, 2])}") for i in range(3000)]
    rows += [(5000, None, "s0"), (5001, "", None), (5002, "a b c", None), (5002, "a b c", None)]
    docs = docs_of(rows)
    got = mixing.sample_copies(docs, (1, 2, 3), 3).collect()
    total = sum(len((t or "").split()) for _, t, _ in rows)
    by = {}
    for r in got:
        own = by.setdefault(r["source"], {"size": 0, "taken": 0, "target": r["target"], "given": r["source_size"]})
        own["size"] += r["size"]
        own["taken"] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    caps, weights = {s: 3 * v["size"] for s, v in by.items()}, {"s0": 1, "s1": 2, "s2": 3, None: 1}
    want, free, left = {}, set(by), float(total)
    while over := [s for s in free if left * weights[s] / sum(weights[f] for f in free) > caps[s]]:
        for s in over:
            want[s] = caps[s]
            free.remove(s)
        left = total - sum(want.values())
    want |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    for s, v in by.items():
        assert v["size"] == v["given"] and abs(v["target"] - want[s]) < 1e-6 * total
        assert abs(v["taken"] - v["target"]) <= 130
    mixed = mixing.mix_sources(docs.withColumn("copy", F.lit("x")), (1, 2, 3), 3)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.count() == sum(r["copies"] for r in got)
    assert mixing.mix_sources(docs.limit(0), (1, 2, 3), 3).count() == 0


def test_repeated_row_keeps_the_target(docs_of):
    rng = random.Random(6)
    rows = [(i, "word " * rng.randint(1, 60), s) for i in range(1000) for s in ["a" if i % 3 else "b"]]
    docs = docs_of(rows + [(5000, "word " * 50, "a")] * 800)
    got = mixing.sample_copies(docs, (1, 2), 3).collect()
    taken = {s: sum(r["size"] * r["copies"] for r in got if r["source"] == s) for s in "ab"}
    for r in got:
        assert abs(taken[r["source"]] - r["target"]) <= 60
    mixed = mixing.mix_sources(docs, (1, 2), 3)
    assert mixed.filter("doc_id = 5000").count() == sum(r["copies"] for r in got if r["doc_id"] == 5000)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"en": "the wh ing th ough and sh", "de": "der sch ung ü ich ein ß", "fr": "le eau é oi que ç ai"}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang].split()) for _ in range(rng.randint(1, 3))) for _ in range(25))
    rows = [(i, text(lang), lang) for i in range(300) for lang in [rng.choice(list(parts))]]
    rows += [(900, None, "en"), (901, "12 !", "de"), (902, text("fr"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    held = [(got[i]["lang_pred"], lang) for i, _, lang in rows[:300] if i % 3 == 1]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and got[902]["lang_pred"] == "fr"
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark, docs_of):
    rng = random.Random(5)
    text = lambda bad: " ".join(rng.choice(["vile", "rotten"]) if bad and k % 20 == 7 else f"the w{rng.randint(0, 400)}" for k in range(40))
    rows = [(i, text(i % 3 == 0), "s") for i in range(600)]
    docs = docs_of([*rows, (900, None, "s"), (901, "", "s")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, label int")
    model = toxicity.fit_toxicity_model(docs, labels)
    got = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901] < toxicity.THRESHOLD
    assert sum((got[i] >= toxicity.THRESHOLD) == (i % 3 == 0) for i in range(400, 600)) >= 190
    toxicity.fit_toxicity_model(docs, labels.limit(0))


def test_toxicity_learns_from_all_documents_however_long(spark, docs_of):
    # Texts made up for the test: ten rare words in three documents each, beside one very long word.
    docs = docs_of([(i, f"{i // 3}vile" if i < 30 else "mild", "s") for i in range(60)]) \
        .withColumn("text", F.concat("text", F.lit(" "), F.repeat(F.lit("x"), 400_000)))
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)], "doc_id long, label int")
    assert (toxicity.fit_toxicity_model(docs, labels).words > 0).sum() == 12


def test_toxicity_learned_in_many_parts(spark, docs_of, monkeypatch):
    monkeypatch.setattr(toxicity, "PART_DOCUMENTS", 100)
    docs = docs_of([(i, " ".join(f"w{i * k % 89}" for k in range(1, 20)) + " vile" * (i % 3 == 0), "s") for i in range(900)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, label int")
    model = toxicity.fit_toxicity_model(docs, labels)
    got = docs.filter("doc_id >= 600").select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("score")).collect()
    assert sum((r["score"] >= toxicity.THRESHOLD) == (r["doc_id"] % 3 == 0) for r in got) >= 290
