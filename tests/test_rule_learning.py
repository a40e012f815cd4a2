"""Learned rules: what their patterns match, what they fix and break, and what held-out reviews allow."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from recordsmith.functions import forms, rules
from recordsmith.plans import learning
from recordsmith.sources import tables as S

TEXTS = ["24 in", "24 in", " 24in ", "24 IN", "24 in.", "2.4 in", "2.4.5 in", "2.4.5.6 in", "24.", ".24", "24", "2 4", "2,4", "",
         " ", "a  b", "a b", "ab", "A\tB", "a-b", "a.b", "(a) [b]\\ $c^ {0}", "(a) [b]\\ $c^ {17}", "É 1", "é 1", "x0", "x 10 y", "1\n2", "\U0001f600 5"]


def test_form_pattern_matches_exactly_its_form(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string").withColumn("form", forms.form(F.col("text")))
    others = texts.select(F.col("text").alias("other"), F.col("form").alias("other_form"),
                          forms.form_pattern(F.col("form"), F.lit(0), F.lit(1)).alias("pattern"))
    rows = texts.crossJoin(others).withColumn("matches", F.rlike("text", F.concat(F.lit("(?i)\\A(?:"), "pattern", F.lit(")\\z")))).collect()
    assert [r for r in rows if r["matches"] != (r["form"] == r["other_form"])] == []
    assert len({r["form"] for r in rows if r["text"].strip().lower().replace(" ", "").replace(" ", "") == "24in"}) == 1


def test_phrase_pattern_occurs_exactly_where_the_phrase_does(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS + ["Brillé x", "brill", "a b c d", "b, c"]], "text string") \
        .withColumn("phrases", forms.phrases(F.col("text")))
    found = texts.select(F.explode("phrases").alias("phrase")).distinct()
    rows = texts.crossJoin(found).withColumn("occurs", F.rlike("text", F.concat(F.lit("(?i)"), forms.phrase_pattern(F.col("phrase"))))).collect()
    assert rows and [r for r in rows if r["occurs"] != (r["phrase"] in r["phrases"])] == []


def reviewed(spark, rows):
    """Reviews made up for the test: (review_id, field, raw value, canonical value)."""
    return spark.createDataFrame([(i, f, raw, c, "r", datetime(2026, 1, 1)) for i, f, raw, c in rows], S.VALUE_REVIEWS_SCHEMA)


CASES = [("PixelPitch", "0.{} millimetres", "0.{}"), ("VesaMount", "{0} by {0}", "{0} {0}"), ("ScreenSize", "{} in", "{}")]


@pytest.fixture
def made_up(spark, tables_with):
    rows = [(10 * i + n, f, raw.format(20 + i), c.format(20 + i)) for i in range(8) for n, (f, raw, c) in enumerate(CASES)]
    rows += [(1001, "Brand", "the Nuvolux shop", "Nuvolux"), (1002, "Brand", "NUVOLUX inc", "Nuvolux"), (1003, "Brand", "the best shop", None),
             (1006, "PixelPitch", "9 millimetres", None), (1007, "Brand", "by Veltrox", "Veltrox"), (1008, "HeightAdjustment", "11 cm", "110"),
             (1010, "Brand", "Nuvolux", "Nuvolux")]
    return tables_with(value_reviews=reviewed(spark, rows))


def test_learned_rules(spark, made_up):
    got = {(r["field"], r["kind"], r["label"]): r for r in learning.learn_rules(spark, made_up).collect()}
    # One reviewer's "nothing" against seven pitches is one break for too few fixes.
    assert set(got) == {("VesaMount", "extract", None), ("Brand", "label", "Nuvolux")}
    assert got["Brand", "label", "Nuvolux"]["n_fixed"] == 2


def test_held_out_reviews_withdraw_a_field(spark, tables_with):
    rows = [(i, "ScreenSize", f"{20 + i} in class", str(20 + i)) for i in (1, 2, 3, 4)]
    kept = tables_with(value_reviews=reviewed(spark, rows))
    assert [r["field"] for r in learning.learn_rules(spark, kept).collect()] == ["ScreenSize"]
    against = tables_with(value_reviews=reviewed(spark, rows + [(5, "ScreenSize", "99 in class", None)]))
    assert learning.learn_rules(spark, against).collect() == []


def test_without_reviews(spark, tables_with):
    assert learning.learn_rules(spark, tables_with(value_reviews=reviewed(spark, []))).collect() == []
