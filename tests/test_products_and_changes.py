"""Product and change reports against brute-force computations over the plain model's outcomes."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plain_model import Catalogue, clean_message
from recordsmith.plans import changes, display, products, store


def scrape_time(text):
    if text and text.isascii() and text.isdigit():
        return int(text) if len(text) <= 10 else int(text) // 1000 if len(text) == 13 else None
    return None


def flat(record):
    leaves = {}
    for name, value in (record or {}).items():
        leaves |= value if isinstance(value, dict) else {name: value}
    return leaves


@pytest.fixture(scope="module")
def catalogue(small_tables):
    return Catalogue(small_tables)


@pytest.fixture(scope="module")
def cleaned(small_tables, catalogue):
    rows = []
    for r in pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist():
        key, status, _, record = clean_message(catalogue, r["key"], r["value"])
        rows.append(r | {"key": key, "status": status, "record": record, "leaves": flat(record)})
    return rows


@pytest.fixture(scope="module")
def products_listed(cleaned):
    """The latest record of each key, by brand and model."""
    latest = {}
    for r in cleaned:
        if r["status"] == "accepted" and r["key"] is not None:
            t = scrape_time(r["leaves"]["FoundTime"])
            rank = (t is not None, t or 0, r["msg_id"])
            if r["key"] not in latest or rank > latest[r["key"]][0]:
                latest[r["key"]] = (rank, r["leaves"])
    found = defaultdict(dict)
    for key, (_, leaves) in latest.items():
        model = (leaves["ModelNumber"] or "").strip("".join(map(chr, range(33))))
        if leaves["Brand"] is not None and model:
            found[leaves["Brand"], re.sub("[a-z]+", lambda m: m[0].upper(), model)][key] = leaves
    return found


@pytest.mark.parametrize("text, amount, currency", [
    ("1.299,50 €", 1299.5, "€"), ("$1,299", 1299.0, "$"), ("1299.9", 1299.9, ""), ("EUR 1.299.000", 1299000.0, "EUR"),
    ("from 12 to 15", None, None), ("free", None, None), (None, None, None), ("£ 5", 5.0, "£"), ("1.,5", 1.5, "")])
def test_price_texts(spark, text, amount, currency):
    row = spark.range(1).select(products.price_amount(F.lit(text).cast("string")).alias("a"),
                                products.price_currency(F.lit(text).cast("string")).alias("c")).first()
    assert row["a"] == amount
    if amount is not None:
        assert row["c"] == currency


def test_cheapest_offers(spark, small_tables, products_listed):
    expected = defaultdict(list)
    for product, keys in products_listed.items():
        for key, leaves in keys.items():
            m = re.fullmatch(r"([^0-9]*)([0-9].*[0-9]|[0-9])([^0-9]*)", leaves["Price"] or "", re.DOTALL)
            if m and not re.search("[^0-9.,]", m[2]):
                parts = re.split("[.,]", m[2])
                decimal = "." + parts.pop() if len(parts) > 1 and 1 <= len(parts[-1]) <= 2 else ""
                currency = (m[1] + m[3]).strip("".join(map(chr, range(33))))
                expected[(*product, currency)].append((float("".join(parts) + decimal), key, leaves["URL"]))
    got = {(r["brand"], r["model"], r["currency"]): (r["n_offers"], r["price"], r["key"], r["url"])
           for r in products.cheapest_offers(spark, small_tables).collect()}
    assert got and got == {k: (len(v), *min(v)) for k, v in expected.items()}


def test_merge_product_records(spark, small_tables, products_listed, catalogue):
    fields = [f["field"] for f in sorted(catalogue.fields, key=lambda f: f["position"])
              if f["field"] in catalogue.rule_fields and f["field"] != "Brand"]
    got = {(r["brand"], r["model"]): r for r in products.merge_product_records(spark, small_tables).collect()}
    assert got.keys() == products_listed.keys()
    for product, keys in products_listed.items():
        votes = {n: Counter(v[n] for v in keys.values() if v[n] is not None) for n in fields}
        row = got[product]
        assert row["n_keys"] == len(keys)
        assert json.loads(row["specs"]) == {n: min(c, key=lambda v: (-c[v], v)) for n, c in votes.items() if c}
        assert row["disputed"] == [n for n in fields if len(votes[n]) > 1]


def test_cluster_accuracy(spark, small_tables, cleaned):
    identified = {r["msg_id"]: r["product_id"] for r in pq.read_table(f"{small_tables}/listing_products.parquet").to_pylist()}
    seen = defaultdict(set)
    for r in cleaned:
        if r["status"] == "accepted" and r["key"] is not None and r["msg_id"] in identified:
            seen[r["key"]].add(identified[r["msg_id"]])
    product = {k: min(v) for k, v in seen.items() if len(v) == 1}
    cluster = {r["key"]: r["cluster_id"] for r in store.product_clusters(spark, small_tables).collect()}
    pairs = Counter()
    for a, b in combinations(product, 2):
        same = product[a] == product[b], cluster[a] == cluster[b]
        pairs.update({"product": same[0], "cluster": same[1], "both": all(same)})
    got = products.cluster_accuracy(spark, small_tables).collect()
    assert [tuple(r)[:4] for r in got] == [(len(product), pairs["product"], pairs["cluster"], pairs["both"])]
    assert got[0]["precision"] == pytest.approx(pairs["both"] / pairs["cluster"])
    assert got[0]["recall"] == pytest.approx(pairs["both"] / pairs["product"])


def test_record_history(spark, small_tables, cleaned):
    scrapes = defaultdict(dict)
    for r in sorted(cleaned, key=lambda r: r["msg_id"]):
        t = scrape_time(r["leaves"].get("FoundTime"))
        if r["status"] == "accepted" and r["key"] is not None and t is not None:
            scrapes[r["key"]][t] = r["leaves"]
    expected = {}
    for key, rows in scrapes.items():
        versions = []
        for t, leaves in sorted(rows.items()):
            state = leaves | {"FoundTime": None}
            if not versions or versions[-1][2] != state:
                versions.append([t, 0, state, leaves])
            versions[-1][1] += 1
        for i, (t, n, _, leaves) in enumerate(versions):
            until = versions[i + 1][0] if i + 1 < len(versions) else None
            expected[key, i + 1] = (t, until, n, {k: v for k, v in leaves.items() if v is not None})
    history = changes.record_history(spark, small_tables)
    got = {(r["key"], r["version"]): (r["a"], r["b"], r["n_scrapes"],
                                      {k: v for k, v in flat(json.loads(r["record"])).items() if v is not None})
           for r in history.withColumns({"a": F.unix_seconds("valid_from"), "b": F.unix_seconds("valid_to")}).collect()}
    assert got == expected
    assert max(version for _, version in got) > 2


def test_rule_change_impact(spark, small_tables, cleaned, tmp_path):
    for name, source in {"display_rules": "proposed_rules", "display_fields": "display_fields",
                         "listing_feed": "listing_feed"}.items():
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_tables}/{source}.parquet")
    after = display.clean_listings_batch(spark, str(tmp_path)).collect()
    before = display.clean_listings_batch(spark, small_tables).collect()
    state = lambda r: (r["status"], r["reason"], {k: v for k, v in flat(json.loads(r["record"] or "{}")).items() if v is not None})
    new = {r["msg_id"]: state(r) for r in after}
    expected = Counter()
    for r in before:
        was, now = state(r), new[r["msg_id"]]
        if was != now:
            fields = sorted(n for n in {*was[2], *now[2]} if was[2].get(n) != now[2].get(n))
            expected[r["msg_id"], *was[:2], *now[:2], tuple((n, was[2].get(n), now[2].get(n)) for n in fields)] += 1
    got = Counter((r["msg_id"], r["old_status"], r["old_reason"], r["new_status"], r["new_reason"],
                   tuple(sorted(zip(r["changed_fields"], r["old_values"], r["new_values"]), key=lambda c: c[0])))
                  for r in changes.rule_change_impact(spark, small_tables).collect())
    assert got and got == expected


def test_equal_catalogues_change_nothing(spark, small_tables):
    spec = display.display_spec(spark, small_tables)
    feed = display.read_listing_feed(spark, small_tables).withColumn("key_in", F.col("key"))
    assert changes.compare_catalogues(feed, spec, spec).isEmpty()


def test_scraper_breakages(spark, small_tables, cleaned, catalogue):
    rows, filled = Counter(), Counter()
    for r in cleaned:
        site = re.match("(?s).*?://([^/?#]+)", r["leaves"].get("URL") or "")
        if site:
            at = site[1].lower(), r["ingest_ts"].date()
            rows[at] += 1
            filled.update((*at, n) for n in catalogue.rule_fields if r["leaves"][n] is not None)
    got = changes.scraper_breakages(spark, small_tables).collect()
    assert len(got) == len(rows) * len(catalogue.rule_fields)
    for r in got:
        site, day, field = r["site"], r["ingest_date"], r["field"]
        days = [day - timedelta(days=k) for k in range(1, 8)]
        n, usual = rows[site, day], sum(rows[site, d] for d in days)
        rate = sum(filled[site, d, field] for d in days) / usual if usual else None
        assert (r["n"], r["n_filled"]) == (n, filled[site, day, field])
        assert r["usual_rate"] == (pytest.approx(rate) if usual else None)
        assert r["broken"] == bool(usual and n >= 20 and filled[site, day, field] / n < rate / 2)
