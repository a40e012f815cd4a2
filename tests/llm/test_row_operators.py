"""Operators that read each document alone, against plain Python versions. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordsmith.llm import chat_format, decontamination, pii, quality_rules, queries, secret_scan, spans, token_counts
from recordsmith.llm.text import hashed_words

WORDS = "the of and River stone; Lamp émue größe 漢字 a$b #x 12 under night window paper".split()


def prose(rng, n):
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t ", " "]) for _ in range(n))


def test_text_statistics(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a b c a b c", "x " * 300, "a b\na b\n\na b"] + [prose(rng, rng.randint(1, 120)) for _ in range(60)]

    def plain(text):
        text = text or ""
        ws = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, covered = Counter(zip(ws, ws[1:], ws[2:])), set()
        for i in range(len(ws) - 2):
            if seen[tuple(ws[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r["i"]: tuple(r["s"][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
           for r in df.select("i", quality_rules.text_statistics(F.col("t")).alias("s")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_rules_are_learned_from_labels(spark, docs_of):
    rng = random.Random(5)
    clean = lambda i: " ".join(f"w{rng.randint(0, 9999)}" for _ in range(80))
    docs = docs_of([(i, clean(i) + " ###***" * 20 * (i % 3 == 0), "s") for i in range(300)] + [(900, None, None), (901, "", "s")])
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(150)], "doc_id long, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs, labels).collect()}
    assert judged == {i: i % 3 != 0 for i in range(300)} | {900: False, 901: False}
    wider = docs.withColumn("n_words", F.lit("clash"))
    kept = quality_rules.keep_good_documents(wider, labels)
    assert kept.columns == wider.columns and kept.count() == 200
    assert quality_rules.judge_quality(docs, labels.limit(0)).filter("kept").count() == 300
    assert quality_rules.keep_good_documents(docs.limit(0), labels).count() == 0


def test_secret_patterns():
    text = 'é API-KEY apikey: "abcdef123456" Token=short AKIAABCDEFGHIJKLMN 0123456789abcdef0 token = password="longenough1234"'
    assert [(s.kind, text[s.start:s.end]) for s in secret_scan.pattern_spans(text)] == [
        ("assign", 'apikey: "abcdef123456'), ("access", "AKIAABCDEFGHIJKLMN"), ("hex", "0123456789abcdef0")]


def test_formats_find_unlabelled_tokens(spark, docs_of):
    rng = random.Random(1)
    key = lambda: "".join(rng.choice("0123456789") for _ in range(8)) + "-" + "".join(rng.choice("ghk") for _ in range(8))
    hidden = key()
    docs = docs_of([(i, f"secret = {key()} end", "s") for i in range(200)] + [(500, f"see {hidden} here", "s"), (501, None, "s"), (502, "x" * 50, "s")])
    found = docs.select("doc_id", secret_scan.find_secrets(F.col("text"), secret_scan.fit_formats(docs)).alias("f"))
    got = {r["doc_id"]: r["f"] for r in found.collect()}
    assert [(s["start"], s["end"]) for s in got[500]["added"]] == [(4, 21)]
    assert all(len(got[i]["base"]) == 1 for i in range(200)) and not got[501]["base"] and not got[502]["added"]


def test_formats_tell_secrets_from_long_words(spark, small_tables):
    # All secrets are made up for the test: most are assigned and teach the format, the others stand alone.
    rng = random.Random(8)
    secret = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    texts = queries.read_table(spark, small_tables, "documents").select("doc_id", "text")
    made_up = [(-i, f"secret = {secret()} end") for i in range(1, 301)] + [(-i, f"see {secret()} here") for i in range(1001, 1101)]
    docs = texts.unionByName(spark.createDataFrame(made_up, "doc_id long, text string"))
    found = docs.select("doc_id", F.size(secret_scan.find_secrets(F.col("text"), secret_scan.fit_formats(docs))["added"]).alias("n"))
    added = {r["doc_id"] for r in found.filter("n > 0").collect()}
    assert len([i for i in added if i < -1000]) >= 90
    assert len([i for i in added if i >= 0]) <= texts.count() / 100


def test_formats_find_tokens_like_all_assigned_secrets():
    # All secrets are made up for the test.
    rng = random.Random(5)
    some = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    forms = {"letters": lambda: some("GHKXZ", 13), "digits": lambda: some("0123456789", 12),
             "dotted": lambda: ".".join(some("ghkxz789", 14) for _ in range(3))}
    for form in forms.values():
        examples = [form() for _ in range(300)]
        learned = secret_scan.infer_format(examples)
        learned.least = min(map(learned.likelihood, examples))
        find = lambda text: [text[s.start:s.end] for s in secret_scan.learned_spans(text, {"assign": learned}, [])]
        for secret in examples[:20]:
            assert re.search(secret_scan.POSSIBLE, secret)
            assert find(f"see {secret} here, or {secret}.") == [secret, secret]
            assert find("international understanding, notwithstanding.") == []
    key = examples[0].split(".")[0]
    learned = secret_scan.infer_format([e.split(".")[0] for e in examples])
    learned.least = learned.likelihood(key)
    assert [s[1:] for s in secret_scan.learned_spans(f"A.B.{key}", {"assign": learned}, [])] == [(4, 18)]


def test_personal_data_patterns():
    text = "é a.b@mail.example.com, 10.0.0.255 1.2.3.256 and 4111 1111 1111 1111 or 4111111111111112 or +1 (017) 555-7713. x@y @z.com"
    assert [(s.kind, text[s.start:s.end]) for s in pii.pattern_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    rng, pattern = random.Random(2), re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        t = "".join(rng.choice("ab.@-é 1+") for _ in range(rng.randint(0, 25)))
        assert [(s.start, s.end) for s in pii.pattern_spans(t) if s.kind == "email"] == [m.span() for m in pattern.finditer(t)]


def test_tagger_learns_and_redacts(spark, docs_of):
    rng = random.Random(4)
    text = lambda: f"{prose(rng, 5)} mail {rng.choice('abc')}{rng.randint(0, 99)}@host{rng.randint(0, 9)}.org and call +1 555 {rng.randint(1000000, 9999999)} now"
    docs = docs_of([(i, text(), "s") for i in range(400)] + [(900, None, "s"), (901, "", "s"), (902, "clean words only", "s")])
    model = pii.fit_tagger(docs)
    held = [text() for _ in range(50)]
    want = [set(pii.pattern_spans(t)) for t in held]
    right = sum(len(w & set(g)) for w, g in zip(want, pii.tagged_spans(held, model), strict=True))
    assert right >= 0.8 * sum(map(len, want))
    masked = {r["doc_id"]: r["text"] for r in pii.redact(docs, model).collect()}
    assert all("[EMAIL]" in masked[i] and "@" not in masked[i] for i in range(400))
    assert (masked[900], masked[901], masked[902]) == (None, "", "clean words only")
    assert pii.fit_tagger(docs.limit(0)) is None


def test_tagger_learns_from_different_windows(docs_of, monkeypatch):
    monkeypatch.setattr(pii, "train_tagger", lambda x, y: (x, y))
    # The addresses are made up for the test.
    rows = [f"line {k} of all pages" for k in (1, 22, 333) for _ in range(100)] + ["a" * n + "@mail.example" for n in range(1, 21)]
    x, y = pii.fit_tagger(docs_of([(i, t, "s") for i, t in enumerate(rows)]), 23)
    assert len({tuple(w) for w in x.tolist()}) == len(x) == 23
    assert y.any(axis=1).sum() == 20
    assert len(pii.fit_tagger(docs_of([(i, t, "s") for i, t in enumerate(rows)]), 10)[0]) == 10


def test_token_counts(spark, docs_of):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    rng, pool = random.Random(1), ["a", "B", "'s", " ", "  ", "\n", "é", "漢", "½", "²", "\x1c", "　", "!", "7", "<|endoftext|>", "😀"]
    texts = [None, "", *("".join(rng.choice(pool) for _ in range(rng.randint(1, 40))) for _ in range(500))]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs_of([(i, t, "s") for i, t in enumerate(texts)]), path, 512).collect()}
    whole = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert got == {i: len(e) for i, e in enumerate(whole)}


def test_benchmark_items_are_found(spark, docs_of):
    rng = random.Random(6)
    text = lambda n: " ".join(f"{rng.choice('bcdfg')}{rng.randint(0, 3000)}" for _ in range(n))
    items = [(i, text(rng.randint(6, 70))) for i in range(30)] + [(98, None), (99, "too short")]
    near = items[0][1].split() + text(40).split()
    near[3] = "changed"
    items.append((50, " ".join(items[0][1].split() + near[len(items[0][1].split()):])))
    docs = docs_of([(i, f"{text(200)} {items[i][1].upper()}. {text(i)}", "s") for i in range(30)]
                   + [(100 + i, text(300), "s") for i in range(50)] + [(200, None, "s"), (201, "", "s")])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(30)}
    assert all(r["similarity"] == 1 and r["first_word"] == 200 for r in found)
    clean = decontamination.drop_leaking_documents(docs.withColumn("leaks", F.lit(1)), benchmark)
    assert clean.count() == 52 and "leaks" in clean.columns
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_edited_benchmark_items_are_found(spark, docs_of):
    rng = random.Random(9)
    text = lambda n: [f"{rng.choice('bcdfg')}{rng.randint(0, 9000)}" for _ in range(n)]
    items = [text(49 if i % 2 else 234) for i in range(120)]
    docs = []
    for i, item in enumerate(items):
        edited = list(item)
        # Each changed word changes five shingles: 40 of 50 stay the same, or 205 of 255.
        for k in [rng.randint(4, 44)] if i % 2 else rng.sample(range(4, 230, 6), 5):
            edited[k] = "changed"
        docs.append((i, " ".join(text(60) + edited + text(60)), "s"))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontamination.find_leaks(docs_of(docs), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"]) for r in found) == [(i, i, 60) for i in range(120)]


def test_benchmark_search_matches_all_windows():
    rng = random.Random(10)
    text = lambda n: [rng.choice("abc") if rng.random() < 0.3 else f"w{rng.randint(0, 40)}" for _ in range(n)]
    items = [text(rng.randint(5, 40)) for _ in range(8)] + [["a"] * 12]
    index = decontamination.ItemIndex([(i, " ".join(t)) for i, t in enumerate(items)])
    parts_of = lambda words: decontamination.shingles(hashed_words(pa.array([" ".join(words)]))[0])
    several = 0
    for _ in range(300):
        item = list(rng.choice(items))
        for _ in range(rng.randint(0, 2)):
            item[rng.randrange(len(item))] = "changed"
        doc = parts_of(text(rng.randint(0, 20)) + item[rng.randint(0, 2):len(item) - rng.randint(0, 2)] + text(rng.choice([0, 9])))
        want = {}
        for i, size in enumerate(index.sizes):
            best = max((index.similarity(i, doc[max(0, p):p + size]) for p in range(1 - size, len(doc))), default=0)
            if best >= decontamination.SIMILARITY - 1e-9:
                want[i] = round(best, 9)
        got = index.search(doc, np.array([0, len(doc)])).get(0, {})
        assert {i: round(s, 9) for i, (s, _) in got.items()} == want
        several += len(want)
    assert several > 50


def test_benchmark_item_cut_off_at_the_end_of_a_batch():
    words = [f"w{i}" for i in range(90)]
    for size in range(10, 60):
        index = decontamination.ItemIndex([(1, " ".join(words[:size]))])
        doc = decontamination.shingles(hashed_words(pa.array([" ".join(words[60:] + words[:size - 1])]))[0])
        assert index.search(doc, np.array([0, len(doc)]))[0][0][1] == 30


def test_conversations_round_trip(spark):
    rng = random.Random(8)
    pool = [*chat_format.FOREIGN, chat_format.START, chat_format.MESSAGE, chat_format.END, "<|image|>", "\\", "\\\\", "<", "|", "ok", "\n", "é"]
    for _ in range(2000):
        turns = [(rng.choice(["user", "assistant", "", "a\\b<|end|>"]), "".join(rng.choice(pool) for _ in range(rng.randint(0, 8)))) for _ in range(3)]
        out = chat_format.format_turns([{"role": r, "parts": [{"kind": "text", "text": t}]} for r, t in turns])
        assert chat_format.read_turns(out["formatted"]) == turns
        learned = [chat_format.unescape(out["formatted"][s["start"]:s["end"]]) for s in out["loss"]]
        assert learned == [t for r, t in turns if r == "assistant"]
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, None, None, "x"), (2, None, None, "x")]
    got = {r["conv_id"]: r for r in queries.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"], got[2]["loss_chars"]) == (2, 1, 2, 0)


def test_attachments_keep_their_place():
    part = {"text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    turn = {"role": "user", "parts": [part | {"kind": "text", "text": "see "}, part | {"kind": "image", "ref": "a.png", "width": 56, "height": 29},
                                      part | {"kind": "audio", "ref": "b.wav", "seconds": 2.0}, part | {"kind": "document", "ref": "c.pdf", "pages": 2}]}
    out = chat_format.format_turns([turn])
    assert [(a["ref"], a["tokens"]) for a in out["attachments"]] == [("a.png", 4), ("b.wav", 25), ("c.pdf", 2048)]
    assert all(out["formatted"].startswith(chat_format.PLACEHOLDERS[a["kind"]], a["place"]) for a in out["attachments"])


def test_spans_are_joined_in_order(spark):
    row = [("hex", 9, 12), ("assign", 9, 20), ("access", 1, 5)]
    df = spark.createDataFrame([(row,)], f"s {spans.SPANS}")
    both = df.select(spans.joined(F.col("s"), secret_scan.KINDS, True), spans.joined(F.col("s"), secret_scan.KINDS, False)).first()
    assert tuple(both) == ("access:1:5,assign:9:20,hex:9:12", "assign:9:20,access:1:5,hex:9:12")


def test_spans_apart_match_all_pairs():
    rng = random.Random(7)
    for _ in range(500):
        taken = [spans.Span("a", s, s + rng.randint(1, 9)) for s in rng.choices(range(60), k=rng.randint(0, 6))]
        found = [spans.Span("b", s, s + rng.randint(1, 9)) for s in sorted(rng.choices(range(60), k=rng.randint(0, 8)))]
        kept = []
        for s in found:
            if all(s.end <= t.start or s.start >= t.end for t in taken + kept):
                kept.append(s)
        assert spans.apart(found, taken) == kept


def test_address_with_thousands_of_zeros():
    text = "0" * 9000 + "1.2.3.4"
    assert pii.pattern_spans(text) == [spans.Span("ip", 0, len(text))]


def test_short_benchmark_items_are_found_word_for_word(spark, docs_of):
    items = [(1, "Yes"), (2, "the red fox"), (3, "one two three four"), (4, ""), (5, None), (6, "yes")]
    docs = [(1, "oh YES, the red, fox", "s"), (2, "the red", "s"), (3, "fox one two", "s"), (4, "three four", "s"),
            (5, "zero one two three four", "s"), (6, None, "s"), (7, "yesterday", "s")]
    found = decontamination.find_leaks(docs_of(docs).coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1.0, 1), (1, 2, 1.0, 2), (1, 6, 1.0, 1), (5, 3, 1.0, 1)]
