"""Lowest values over periods and the price history, against a scan of every period at every time."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plain_model import CONTROL, Catalogue, clean_message
from recordsmith.operators.intervals import END_OF_TIME, lowest_holding
from recordsmith.plans import prices, products
from test_products_and_changes import flat, scrape_time


def scan(periods):
    """``{(group, t): (lowest, n)}`` from ``(group, value, start, end)``, end None for good."""
    found = {}
    for group in {p[0] for p in periods}:
        mine = [p for p in periods if p[0] == group]
        for t in {x for p in mine for x in p[2:] if x is not None}:
            holding = [v for _, v, start, end in mine if start <= t and (end is None or t < end)]
            found[group, t] = (min(holding, default=None), len(holding))
    return found


@pytest.mark.parametrize("span", [40, 10 ** 10 - 1])
def test_lowest_holding(spark, span):
    draw = random.Random(span)
    periods = [("a", 1.0, 0, None), ("b", 2.0, 5, 6), ("b", 2.0, 5, 6), ("b", 3.0, 0, 8), ("c", 1.0, span, None)]
    for _ in range(150):
        start = draw.randrange(span)
        end = draw.choice([None, draw.randrange(start + 1, span + 1)])
        periods.append((draw.choice("def"), float(draw.randrange(20)), start, end))
    rows = lowest_holding(spark.createDataFrame(periods, "g string, v double, start long, end long"), "g", "v").collect()
    assert len(rows) == len({(r["g"], r["t"]) for r in rows})
    assert {(r["g"], r["t"]): (r["lowest"], r["n_holding"]) for r in rows} == scan(periods)
    assert span < END_OF_TIME


def offer(leaves):
    """(brand, model, currency) and amount, or None."""
    model = re.sub("[a-z]+", lambda m: m[0].upper(), (leaves["ModelNumber"] or "").strip(CONTROL))
    m = re.fullmatch(r"([^0-9]*)([0-9](?:[0-9.,]*[0-9])?)([^0-9]*)", leaves["Price"] or "", re.DOTALL)
    if leaves["Brand"] is None or not model or not m:
        return None
    parts = re.split("[.,]", m[2])
    cents = "." + parts.pop() if len(parts) > 1 and len(parts[-1]) in (1, 2) else ""
    return (leaves["Brand"], model, (m[1] + m[3]).strip(CONTROL)), float("".join(parts) + cents)


@pytest.mark.parametrize("folder", ["small_tables", "repeated"])
def test_best_price_history(spark, small_tables, tables_with, folder):
    tables = small_tables
    if folder == "repeated":
        feed = spark.read.parquet(f"{small_tables}/listing_feed.parquet")
        tables = tables_with(listing_feed=feed.union(feed.sample(0.3, 1)))
    catalogue, seen = Catalogue(small_tables), defaultdict(dict)
    for r in sorted(pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist(), key=lambda r: r["msg_id"]):
        key, status, _, record = clean_message(catalogue, r["key"], r["value"])
        t = scrape_time(flat(record).get("FoundTime"))
        if status == "accepted" and key is not None and t is not None:
            seen[key][t] = offer(flat(record))
    periods = []
    for offers in seen.values():
        times = sorted(offers)
        periods += [(*offers[t], t, end) for t, end in zip(times, [*times[1:], None]) if offers[t]]
    expected, last = {}, {}
    for (product, t), (lowest, n) in sorted(scan(periods).items()):
        if product not in last or last[product] != lowest:
            expected[(*product, t)] = (lowest, n)
        last[product] = lowest
    rows = prices.best_price_history(spark, tables).withColumn("t", F.unix_seconds("changed_at")).collect()
    assert len(rows) == len(expected) > 0
    assert {(r["brand"], r["model"], r["currency"], r["t"]): (r["price"], r["n_offers"]) for r in rows} == expected


def test_last_price_is_the_cheapest_current_offer(spark, small_tables):
    last = {}
    for r in sorted(prices.best_price_history(spark, small_tables).collect(), key=lambda r: r["changed_at"]):
        last[r["brand"], r["model"], r["currency"]] = r["price"]
    current = {(r["brand"], r["model"], r["currency"]): r["price"] for r in products.cheapest_offers(spark, small_tables).collect()}
    assert {k: v for k, v in last.items() if v is not None}.items() <= current.items()
    assert all(current.get(k) is None for k, v in last.items() if v is None)
