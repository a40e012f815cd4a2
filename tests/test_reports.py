"""Key-level reports against brute-force computations over the plain model's outcomes."""

import json
import re
from collections import Counter, defaultdict
from statistics import median

import pyarrow.parquet as pq
import pytest

from plain_model import Catalogue, clean_message, expanded_texts, java_pattern, parse_strict_typed
from recordsmith.plans import reports, store


def _scrape_t(text):
    if text is None:
        return None
    if text.isascii() and text.isdigit() and 1 <= len(text) <= 10:
        return int(text)
    if text.isascii() and text.isdigit() and len(text) == 13:
        return int(text) // 1000
    return None


@pytest.fixture(scope="module")
def accepted(small_tables):
    cat = Catalogue(small_tables)
    rows = []
    for r in pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist():
        key, status, _, rec = clean_message(cat, r["key"], r["value"])
        if status == "accepted" and key is not None:
            rows.append({"msg_id": r["msg_id"], "key": key, "rec": rec, "t": _scrape_t(rec.get("FoundTime"))})
    return rows


def test_latest_per_key(spark, small_tables, accepted):
    best, counts = {}, defaultdict(int)
    for r in accepted:
        counts[r["key"]] += 1
        rank = (r["t"] is not None, r["t"] or 0, r["msg_id"])
        if r["key"] not in best or rank > best[r["key"]][0]:
            best[r["key"]] = (rank, r)
    got = {r["key"]: r for r in reports.latest_per_key(spark, small_tables).collect()}
    assert set(got) == set(best)
    for k, (_, r) in best.items():
        assert got[k]["msg_id"] == r["msg_id"]
        assert got[k]["n_records"] == counts[k]


def test_price_changes(spark, small_tables, accepted):
    by_key = defaultdict(dict)
    for r in accepted:
        if r["t"] is not None:
            by_key[r["key"]][r["msg_id"]] = r
    expected = set()
    for k, msgs in by_key.items():
        ordered = sorted(msgs.values(), key=lambda r: (r["t"], r["msg_id"]))
        for prev, cur in zip(ordered, ordered[1:]):
            if prev["rec"].get("Price") != cur["rec"].get("Price"):
                expected.add((k, cur["msg_id"], prev["rec"].get("Price"), cur["rec"].get("Price")))
    got = {(r["key"], r["msg_id"], r["old_price"], r["new_price"])
           for r in reports.price_changes(spark, small_tables).collect()}
    assert got == expected


def test_top_keys_rank_and_share(spark, small_tables):
    rows = reports.top_keys(spark, small_tables).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a["n_rows"] >= b["n_rows"] for a, b in zip(rows, rows[1:]))
    assert all(0 < r["share"] <= 1 for r in rows)


def test_reject_reason_counts_add_up(spark, small_tables):
    rows = reports.reject_reason_counts(spark, small_tables).collect()
    n = pq.read_table(f"{small_tables}/listing_feed.parquet").num_rows
    assert sum(r["n"] for r in rows) == n
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-9


def test_product_clusters_are_connected_components(spark, small_tables, accepted):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)


    by_attr = defaultdict(set)
    for r in accepted:
        find(r["key"])
        model = (r["rec"].get("ModelNumber") or "").strip("".join(chr(c) for c in range(33)))
        model = model.translate(str.maketrans("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        if model:
            by_attr["m:" + model].add(r["key"])
        url = r["rec"].get("URL")
        if url is not None:
            u = url.strip("".join(chr(c) for c in range(33)))
            m = re.match(r"([A-Za-z][A-Za-z0-9+.-]*):", u)
            if m:
                s = m.group(1).lower()
                u = ("https" if s == "http" else s) + u[len(m.group(1)):]
            u = u.split("?", 1)[0]
            u = u[:-1] if u.endswith("/") else u
            if u:
                by_attr["u:" + u].add(r["key"])
    for keys in by_attr.values():
        keys = sorted(keys)
        for k in keys[1:]:
            union(keys[0], k)
    got = {r["key"]: r["cluster_id"] for r in store.product_clusters(spark, small_tables).collect()}
    assert set(got) == set(parent)
    for k in got:
        assert got[k] == find(k)


def test_ingest_lag_daily(spark, small_tables):
    cat = Catalogue(small_tables)
    days = defaultdict(lambda: {"n": 0, "n_unknown": 0, "n_late": 0, "n_future": 0, "max_lag_s": None})
    for r in pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist():
        _, _, _, rec = clean_message(cat, r["key"], r["value"])
        if rec is None:
            continue
        ts = r["ingest_ts"]
        d = days[ts.date()]
        d["n"] += 1
        t = _scrape_t(rec.get("FoundTime"))
        if t is None:
            d["n_unknown"] += 1
            continue
        micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
        lag = (micros - t * 1_000_000) // 1_000_000
        d["n_late"] += lag > 3600
        d["n_future"] += lag < 0
        d["max_lag_s"] = lag if d["max_lag_s"] is None else max(d["max_lag_s"], lag)
    got = {r["ingest_date"]: {k: r[k] for k in ("n", "n_unknown", "n_late", "n_future", "max_lag_s")}
           for r in reports.ingest_lag_daily(spark, small_tables).collect()}
    assert got == dict(days)


def test_scrape_cadence(spark, small_tables, accepted):
    times = defaultdict(set)
    for r in accepted:
        if r["t"] is not None:
            times[r["key"]].add(r["t"])
    expected = {}
    for key, seen in times.items():
        ordered = sorted(seen)
        if len(ordered) > 1:
            expected[key] = (len(ordered), ordered[0], ordered[-1], median(b - a for a, b in zip(ordered, ordered[1:])))
    rows = reports.scrape_cadence(spark, small_tables).selectExpr(
        "key", "n_scrapes", "unix_seconds(first_scrape)", "unix_seconds(last_scrape)", "median_gap_s").collect()
    assert expected and {r[0]: tuple(r[1:]) for r in rows} == expected


def test_rule_hit_counts(spark, small_tables):
    catalogue = Catalogue(small_tables)
    rules = sorted(pq.read_table(f"{small_tables}/display_rules.parquet").to_pylist(), key=lambda r: r["seq"])
    patterns = {r["rule_id"]: java_pattern(r["pattern"]) for r in rules}
    of = defaultdict(list)
    for r in rules:
        of[r["field"], r["kind"]].append(r)
    hits = Counter({r["rule_id"]: 0 for r in rules})
    for message in pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist():
        _, _, reason, _ = clean_message(catalogue, message["key"], message["value"])
        if reason not in (None, "too_few_specs"):
            continue
        members = parse_strict_typed(message["value"])
        for composite in catalogue.composites:
            kind, text = members.get(composite["field"], (None, None))
            for piece in re.split(composite["split"], text) if kind == "string" else []:
                hits.update(r["rule_id"] for r in rules if piece and r["kind"] == "expand" and r["source"] == composite["field"]
                            and patterns[r["rule_id"]].search(piece))
        for field, text in expanded_texts(catalogue, members).items():
            if field not in catalogue.rule_fields or text is None:
                continue
            if catalogue.extract_value(field, text):
                hits[[r["rule_id"] for r in of[field, "extract"] if patterns[r["rule_id"]].fullmatch(text)][-1]] += 1
            elif label := catalogue.label_value(field, text):
                hits[next(r["rule_id"] for r in of[field, "label"] if r["label"] == label and patterns[r["rule_id"]].search(text))] += 1
    got = {r["rule_id"]: r["hits"] for r in reports.rule_hit_counts(spark, small_tables).collect()}
    assert sum(hits.values()) > 0 and got == hits
