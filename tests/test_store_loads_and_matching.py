"""Store audit and loads, product matching, rescued listings, implied specs and presence streams against brute force."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plain_model import Catalogue, clean_message, parse_strict_typed
from recordsmith.functions import values
from recordsmith.plans import changes, display, products, store
from recordsmith.sources import tables as S
from recordsmith.streaming import presence
from test_products_and_changes import flat, scrape_time

DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def catalogue(small_tables):
    return Catalogue(small_tables)


@pytest.fixture(scope="module")
def cleaned(small_tables, catalogue):
    rows = []
    for r in pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist():
        key, status, reason, record = clean_message(catalogue, r["key"], r["value"])
        rows.append(r | {"key": key, "status": status, "reason": reason, "record": record, "leaves": flat(record),
                         "ingest_ts": r["ingest_ts"].replace(tzinfo=None), "members": parse_strict_typed(r["value"]) or {}})
    return rows


def accepted(rows):
    return [r for r in rows if r["status"] == "accepted" and r["key"] is not None]


def rank(r):
    t = scrape_time(r["leaves"]["FoundTime"])
    return t is not None, t or 0, r["msg_id"]


def latest(rows):
    found = {}
    for r in accepted(rows):
        if r["key"] not in found or rank(r) > rank(found[r["key"]]):
            found[r["key"]] = r
    return found


@pytest.fixture(scope="module")
def merged(spark, small_tables):
    """Specs by brand and model; the vote itself is tested with the merged records."""
    return {(r["brand"], r["model"]): json.loads(r["specs"]) for r in products.merge_product_records(spark, small_tables).collect()}


def test_daily_loads(spark, small_tables, cleaned):
    kept = {r["key"]: scrape_time(r["found_time"]) for r in pq.read_table(f"{small_tables}/stored_displays.parquet").to_pylist()}
    expected = []
    for date in sorted({r["ingest_ts"].date() for r in cleaned}):
        day = [r for r in cleaned if r["ingest_ts"].date() == date]
        status = {r["msg_id"]: r["status"] for r in day}
        done = Counter()
        for key, r in latest(day).items():
            t = scrape_time(r["leaves"]["FoundTime"])
            change = "insert" if key not in kept else "update" if t is not None and (kept[key] is None or t > kept[key]) else "keep"
            done[change] += 1
            kept[key] = kept[key] if change == "keep" else t
        ok = sum(s == "accepted" for s in status.values())
        expected.append((date, len(status), len(day) - len(status), ok, len(status) - ok, done["insert"], done["update"], done["keep"], len(kept)))
    assert sorted(map(tuple, store.daily_store_loads(spark, small_tables).collect())) == expected


def test_a_repeated_load_changes_nothing(spark, small_tables):
    records, spec = store._latest(spark, small_tables)
    once = store.merge_store(store.stored_records(spark, small_tables, spec.pack), records, spec.pack).checkpoint()
    twice = store.merge_store(once, records, spec.pack)
    rows = lambda df: sorted(map(str, df.select(*store.STORE_COLUMNS).collect()))
    assert rows(once) == rows(twice) and set(r[0] for r in twice.select("change").distinct().collect()) == {None, "keep"}


def test_audit_tells_current_outdated_and_wrong_records(spark, small_tables, tables_with, catalogue):
    versions, _ = changes.record_versions(spark, small_tables)
    several = [r["key"] for r in versions.filter("version >= 2").select("key").distinct().orderBy("key").limit(6).collect()]
    shared = versions.filter(F.col("key").isin(several) & (F.col("version") <= 2)).checkpoint()
    first, second = (shared.filter(F.col("version") == v) for v in (1, 2))
    at = second.select("key", "first")
    # Made-up store rows: the newest state, an old one, one that never was, and one from before the first scrape.
    row = lambda df, keys, record, late: df.filter(F.col("key").isin(keys)).select(
        "key", F.lit("u").alias("url"), F.lit("m").alias("model_number"), F.lit("1").alias("found_time"),
        F.timestamp_seconds(F.col("first") + late).alias("stored_at"), F.lit(1).alias("version"), record.alias("record"))
    rows = row(second, several[:1], F.col("_rec"), 0).unionByName(
        row(first.drop("first").join(at, "key"), several[1:2], F.col("_rec"), 5)).unionByName(
        row(second, several[2:3], F.col("_rec").withField("Brand", F.lit("Never")), 5)).unionByName(
        row(first, several[3:4], F.col("_rec"), -1))
    got = {r["key"]: r for r in changes.audit_store(spark, tables_with(stored_displays=rows.coalesce(1))).collect()}
    assert [(got[k]["status"], got[k]["version"]) for k in several[:4]] == [("match", 2), ("outdated", 2), ("wrong", 2), ("unknown", None)]
    assert got[several[0]]["changed_fields"] == got[several[3]]["changed_fields"] == []
    old, new = ({r["key"]: flat(r["_rec"].asDict(True)) for r in df.collect()} for df in (first, second))
    assert got[several[1]]["changed_fields"] == [n for n in catalogue.names if n != "FoundTime" and n in new[several[1]]
                                                 and old[several[1]][n] != new[several[1]][n]]
    assert got[several[2]]["changed_fields"] == ["Brand"]


@pytest.mark.parametrize("url, page", [
    ("HTTP://Shop.example/P/1/?b=2&utm_source=x&a=1#top", "shop.example/P/1?a=1&b=2"),
    ("https://shop.example/p?Item=7?ref=feed&utm_campaign=9 ", "shop.example/p?Item=7"),
    ("https://shop.example", "shop.example?"), ("https://shop.example/p?refurbished=1", "shop.example/p?refurbished=1"),
    ("no url", "no url"), (None, None)])
def test_page_address(spark, url, page):
    assert spark.range(1).select(values.page_address(F.lit(url).cast("string"))).first()[0] == page


def listing(i, url, brand="Kestrix", model="KX-1", size='24"', rate="60Hz", found="1788000000"):
    """A made-up message."""
    value = {"URL": url, "Brand": brand, "ModelNumber": model, "FoundTime": found, "ScreenSize": size, "RefreshRate": rate,
             "Resolution": "1920x1080"}
    return i, 0, i, datetime(2026, 9, 1, tzinfo=timezone.utc), None, json.dumps(value)


def test_products_are_matched_across_shops(spark, tables_with):
    rows = [listing(1, "https://a.example/p/1"), listing(2, "http://a.example/p/1?ref=x", model=""), listing(3, "https://b.example/?id=1", brand="?"),
            listing(4, "https://b.example/?id=2", model="KX-2"), listing(5, "https://c.example/1", brand="Veltrox"),
            listing(6, "https://c.example/2", size='49"', rate="240Hz"), listing(7, "https://a.example/p/1?ref=y"),
            listing(8, "https://d.example/9", model=""), listing(8, "https://d.example/9", model="")]
    folder = tables_with(listing_feed=spark.createDataFrame(rows, S.LISTING_FEED_SCHEMA))
    key = {r["key"]: r["msg_id"] for r in display.clean_listings_batch(spark, folder).collect()}
    groups = defaultdict(set)
    for r in products.match_products(spark, folder).collect():
        groups[r["group_id"]].add(r["key"])
        assert r["group_id"] <= r["key"]
    assert sorted(sorted(key[k] for k in g) for g in groups.values()) == [[1, 2, 3, 7], [4], [5], [6], [8]]


def test_matching_is_precise(spark, data_root):
    found = products.match_accuracy(spark, os.path.join(data_root, "sf0.01")).first()
    assert found["product_pairs"] >= 100 and found["precision"] >= 0.95 and found["recall"] >= 0.9


def test_thin_listings_are_filled_from_their_product(spark, small_tables, catalogue, cleaned, merged):
    expected = Counter()
    for r in (r for r in cleaned if r["reason"] == "too_few_specs"):
        leaves = r["leaves"]
        model = (leaves["ModelNumber"] or "").strip("".join(map(chr, range(33)))).upper()
        specs = merged.get((leaves["Brand"], model), {})
        new = {n: specs[n] for n in catalogue.names if n in specs and leaves.get(n) is None}
        enough = sum((leaves | new)[n] is not None for n in catalogue.key_specs) >= 2
        expected[r["msg_id"], r["key"], "accepted" if enough else "rejected", tuple(new), tuple(new.values())] += 1
    got = Counter((r["msg_id"], r["key"], r["status"], tuple(r["filled"]), tuple(r["filled_values"]))
                  for r in products.rescue_thin_listings(spark, small_tables).collect())
    assert got == expected and {k[2] for k in got} == {"accepted", "rejected"}


def test_implied_specs(spark, small_tables, catalogue, merged):
    least = max(4, 0.01 * len(merged))
    baskets = [tuple(sorted(s.items(), key=lambda i: catalogue.names.index(i[0]))) for s in merged.values()]
    hold, whole = Counter(), Counter()
    for b in baskets:
        for given in [(), *((i,) for i in b), *combinations(b, 2)]:
            for item in b:
                if item[0] not in [g[0] for g in given]:
                    hold[given, item] += 1
                    whole[given, item[0]] += 1
    strong = {(g, i) for (g, i), n in hold.items() if n >= least and n >= 0.95 * whole[g, i[0]]}
    parts = lambda g: [p for k in range(len(g)) for p in combinations(g, k)]
    expected = sorted(([f"{f}={v}" for f, v in g], *i, whole[g, i[0]], hold[g, i], hold[g, i] / whole[g, i[0]])
                      for g, i in strong if not any((p, i) in strong for p in parts(g)))
    assert sorted(map(tuple, products.spec_implications(spark, small_tables, least=4).collect())) == expected != []


def test_crawl_runs(spark, small_tables, cleaned):
    seen = defaultdict(list)
    for r in cleaned:
        url = r["members"].get("URL", (None, None))[1] or ""
        if "://" in url and (host := url.split("://", 1)[1].split("/")[0].split("?")[0].split("#")[0].lower()):
            seen[host].append((r["ingest_ts"], r["status"] == "accepted"))
    expected = []
    for site, times in seen.items():
        runs = []
        for t, ok in sorted(times):
            if not runs or t - runs[-1][-1][0] > timedelta(minutes=30):
                runs.append([])
            runs[-1].append((t, ok))
        expected += [(site, run[0][0], run[-1][0], len(run), sum(ok for _, ok in run)) for run in runs]
    assert sorted(map(tuple, presence.crawl_runs_stream(spark, small_tables).collect())) == sorted(expected)


def test_lost_listings(spark, small_tables, cleaned):
    now = max(r["ingest_ts"] for r in cleaned)
    named = [r for r in cleaned if r["reason"] not in ("malformed_json", "missing_required") and r["key"]]
    seen = {k: max(r["ingest_ts"] for r in named if r["key"] == k) for k in {r["key"] for r in accepted(cleaned)}}
    urls = {r["key"]: r["leaves"]["URL"] for r in accepted(cleaned)}
    expected = sorted((k, urls[k], t) for k, t in seen.items() if t < now - 7 * DAY)
    assert sorted(map(tuple, presence.lost_listings_stream(spark, small_tables).collect())) == expected != []


def test_a_listing_that_returns_is_no_longer_lost(spark):
    t = lambda day: datetime(2026, 9, day, tzinfo=timezone.utc)
    schema = "key string, last_seen timestamp, url string"
    lost = lambda rows: [r["key"] for r in presence.lost_listings(spark.createDataFrame(rows, schema)).collect()]
    assert lost([("a", t(1), "u"), ("b", t(2), "u"), ("c", t(1), None), (None, t(9), None)]) == ["a"]
    assert lost([("a", t(9), "u"), ("b", t(2), "u"), (None, t(9), None)]) == []
