"""The Spark cleaning agrees, message by message, with a plain one-at-a-time model of the rules."""

import json

import pyarrow.parquet as pq
import pytest

from plain_model import Catalogue, clean_message, normalize_record
from recordsmith.operators.catalog import RuleCatalogError
from recordsmith.plans import display
from recordsmith.plans.pipeline import finish, run_pipeline
from recordsmith.sources import tables as S


def _compare(spark, feed_dir, catalogue_dir):
    cat = Catalogue(catalogue_dir)
    feed = pq.read_table(f"{feed_dir}/listing_feed.parquet").to_pylist()
    expected = {}
    for row in feed:
        expected.setdefault(row["msg_id"], []).append(clean_message(cat, row["key"], row["value"]))
    spec = display.display_spec(spark, catalogue_dir)
    out = finish(run_pipeline(S.read_listing_feed(spark, feed_dir), spec), spec)
    got = {}
    for r in out.collect():
        rec = json.loads(r["record"]) if r["record"] is not None else None
        got.setdefault(r["msg_id"], []).append((r["key"], r["status"], r["reason"], rec))
    assert sorted(got) == sorted(expected)
    mismatches = []
    for msg_id, rows in expected.items():
        exp = sorted((k or "", s, rs or "", json.dumps(normalize_record(rec), sort_keys=True)) for k, s, rs, rec in rows)
        act = sorted((k or "", s, rs or "", json.dumps(normalize_record(rec), sort_keys=True)) for k, s, rs, rec in got[msg_id])
        if exp != act:
            mismatches.append((msg_id, exp, act))
    assert not mismatches, mismatches[:3]
    return sum(len(v) for v in expected.values())


def test_cleaning_matches_model_on_odd_rows(spark, odd_tables, small_tables):
    assert _compare(spark, odd_tables, small_tables) > 0


def test_cleaning_matches_model_on_small_scale(spark, small_tables):
    assert _compare(spark, small_tables, small_tables) > 0


def test_broken_catalogue_refuses_to_start(spark, odd_tables):
    with pytest.raises(RuleCatalogError, match="1010 \\(missing_label\\)"):
        display.clean_listings_batch(spark, odd_tables)


def test_every_message_gets_exactly_one_outcome(spark, small_tables):
    out = display.clean_listings_batch(spark, small_tables)
    n_in = spark.read.parquet(f"{small_tables}/listing_feed.parquet").count()
    assert out.count() == n_in
    assert out.filter("status = 'accepted'").count() + out.filter("status = 'rejected'").count() == n_in
    assert out.filter("(status = 'accepted') <> (reason is null)").count() == 0
