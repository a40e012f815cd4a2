"""The operator views and the sinks against the plain model, row by row."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from plain_model import Catalogue, clean_message, expanded_texts, parse_strict_typed
from recordsmith.plans import delivery, display, reports

EARLY = ("malformed_json", "missing_required")


@pytest.fixture(scope="module")
def catalogue(small_tables):
    return Catalogue(small_tables)


@pytest.fixture(scope="module")
def outcomes(small_tables, catalogue):
    rows = []
    for r in pq.read_table(f"{small_tables}/listing_feed.parquet").to_pylist():
        members = parse_strict_typed(r["value"])
        key, status, reason, record = clean_message(catalogue, r["key"], r["value"])
        rows.append({"msg_id": r["msg_id"], "value": r["value"], "members": members, "key": key, "status": status,
                     "reason": reason, "record": record})
    return rows


def same(df, expected):
    rows = lambda found: Counter(json.dumps(list(r), sort_keys=True) for r in found)
    got = rows(df.collect())
    assert got == rows(expected) and got


def written(catalogue, record):
    """A record as its JSON is written: values, explicit nulls of the fields copied as they are, and both groups."""
    kept = {k: {n: v for n, v in x.items() if v is not None} if isinstance(x, dict) else x for k, x in record.items()}
    return {k: v for k, v in kept.items() if v is not None or k in catalogue.passthrough}


def test_require_fields(spark, small_tables, catalogue, outcomes):
    def row(o):
        missing = None if o["members"] is None else [n for n in catalogue.required if n not in o["members"]]
        return o["msg_id"], missing == [], missing
    same(display.require_fields(spark, small_tables), map(row, outcomes))


def test_require_k_of_n(spark, small_tables, catalogue, outcomes):
    counts = [(o["msg_id"], sum(o["record"][n] is not None for n in catalogue.key_specs)) for o in outcomes if o["record"]]
    same(display.require_k_of_n(spark, small_tables), [(m, n, n >= 2) for m, n in counts])


def test_union_rejects(spark, small_tables, outcomes):
    same(display.union_rejects(spark, small_tables), [
        (o["msg_id"], "early" if o["reason"] in EARLY else "late", o["reason"], o["key"]) for o in outcomes if o["reason"]])


def test_serialize_records_writes_explicit_nulls(spark, small_tables, catalogue, outcomes):
    got = [(r["msg_id"], json.loads(r["json"])) for r in display.serialize_records(spark, small_tables).collect()]
    expected = [(o["msg_id"], written(catalogue, o["record"])) for o in outcomes if o["record"]]
    plain = lambda rows: sorted(json.dumps(r, sort_keys=True) for r in rows)
    assert plain(got) == plain(expected)
    assert any(v is None for _, r in got for v in r.values())


@pytest.mark.parametrize("view, kind, method", [(display.extract_value, "extract", "extract_value"),
                                                (display.canonicalize_value, "labels", "label_value")])
def test_rule_views(spark, small_tables, catalogue, outcomes, view, kind, method):
    expected = []
    for o in outcomes:
        texts = expanded_texts(catalogue, o["members"]) if o["record"] else {}
        expected += [(o["msg_id"], n, texts[n], getattr(catalogue, method)(n, texts[n]))
                     for n in getattr(catalogue, kind) if texts.get(n) is not None]
    same(view(spark, small_tables), expected)


def test_sinks_hold_every_message_once(spark, small_tables, catalogue, outcomes):
    accepted = [(r["key"], json.dumps(json.loads(r["value"]), sort_keys=True))
                for r in delivery.write_accepted(spark, small_tables).collect()]
    assert Counter(accepted) == Counter((o["key"], json.dumps(written(catalogue, o["record"]), sort_keys=True))
                                        for o in outcomes if o["status"] == "accepted")
    same(delivery.write_rejected(spark, small_tables).select("msg_id", "key", "value", "reason"),
         [(o["msg_id"], o["key"], o["value"], o["reason"]) for o in outcomes if o["reason"]])


def test_heavy_hitters_stay_within_their_bounds(spark, small_tables, catalogue, outcomes):
    counts = {}
    for o in outcomes:
        texts = expanded_texts(catalogue, o["members"]) if o["record"] else {}
        for n in catalogue.rule_fields:
            if texts.get(n) is not None and catalogue.resolve(n, texts[n]) is None:
                counts.setdefault(n, Counter())[texts[n]] += 1
    exact = [(f, raw, n) for f, c in counts.items() for raw, n in sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10]]
    same(reports.unresolved_heavy_hitters_approx(spark, small_tables), exact)
    for r in reports.unresolved_heavy_hitters_approx(spark, small_tables, k=3, tracked=16).collect():
        assert r["est_n"] >= counts[r["field"]][r["raw"]]
