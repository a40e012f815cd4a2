"""New catalogue rules, learned from reviewed values that today's rules miss.

A missed value suggests rules: if the reviewed result stands in the text as a
number, an extract rule for texts of the same form; otherwise label rules for
the phrases of the text. What a rule would do to all other reviews follows from
the forms and phrases they share, so candidates are judged by grouping, not by
running each on every review.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import forms
from recordsmith.operators import catalog as C
from recordsmith.plans.reviews import latest_reviews, predicted_value
from recordsmith.sources import tables as S

HOLDOUT_MODULUS = 5
FIXES_PER_BREAK = 20
HELD_OUT_LOSS = 0.01
RULE = ["field", "kind", "label", "pattern", "n_fixed", "n_broken"]


def _effect(new: Column) -> list[Column]:
    """How many reviews agree only if the rules give ``new`` in place of ``today``, and only if they don't."""
    now, then = F.col("today").eqNullSafe(F.col("canonical")), new.eqNullSafe(F.col("canonical"))
    return [F.count_if(~now & then).alias("n_fixed"), F.count_if(now & ~then).alias("n_broken")]


def _useful() -> Column:
    return (F.col("n_fixed") > 0) & (F.col("n_broken") * FIXES_PER_BREAK <= F.col("n_fixed"))


def extract_proposals(reviews: DataFrame) -> DataFrame:
    """One extract rule for each form of text where capturing a number, or two in a row, agrees with the reviews.

    ``reviews`` has ``field, raw_value, canonical, today``. Returns rules with
    the ``form`` they are for. A new extract rule comes last in its field and so
    decides every text that it matches.
    """
    found = forms.numbers(F.col("raw_value"))
    capture = lambda n: F.transform(found, lambda _, i: F.struct(
        i.alias("first"), F.lit(n).alias("count"), F.array_join(F.slice(found, i + 1, n), " ").alias("value"), (i + n <= F.size(found)).alias("whole")))
    captures = F.filter(F.concat(capture(1), capture(2)), lambda c: c["whole"])
    judged = (reviews.select("field", forms.form(F.col("raw_value")).alias("form"), "canonical", "today", F.inline(captures))
              .groupBy("field", "form", "first", "count").agg(*_effect(F.col("value"))).filter(_useful()))
    best = judged.groupBy("field", "form").agg(F.max(F.struct(
        (F.col("n_fixed") - F.col("n_broken")).alias("gain"), (-F.col("count")).alias("few"), (-F.col("first")).alias("early"),
        "first", "count", "n_fixed", "n_broken")).alias("rule")).select("field", "form", "rule.*")
    return best.select("form", "field", F.lit("extract").alias("kind"), F.lit(None).cast("string").alias("label"),
                       forms.form_pattern(F.col("form"), F.col("first"), F.col("count")).alias("pattern"), "n_fixed", "n_broken")


def label_proposals(reviews: DataFrame, extracted: DataFrame, labels: DataFrame) -> DataFrame:
    """For each missed review that no new extract rule covers, the label rule that fixes most reviews.

    ``reviews`` also has ``review_id`` and ``by_extract``: whether an extract rule
    decides the value today, which no label can change. Of phrases that fix equally many, the
    longest is taken: nothing shows that less of the text would do. A label
    that the catalogue (``labels``) does not know yet must have a letter.
    """
    worded = reviews.withColumn("phrase", F.explode(forms.phrases(F.col("raw_value"))))
    missed = (worded.filter(F.col("today").isNull() & F.col("canonical").isNotNull())
              .withColumn("form", forms.form(F.col("raw_value"))).join(extracted.select("field", "form"), ["field", "form"], "left_anti")
              .withColumn("label", F.col("canonical")).join(labels.withColumn("known", F.lit(True)), ["field", "label"], "left")
              .filter(F.col("known") | F.col("label").rlike(r"\p{L}")).select("review_id", "field", "phrase", "label"))
    candidates = missed.select("field", "phrase", "label").distinct()
    size = lambda c: F.octet_length(F.encode(c, "UTF-16BE"))
    wins = ~F.col("by_extract") & (F.col("today").isNull() | (size(F.col("label")) > size(F.col("today"))))
    judged = (worded.join(candidates, ["field", "phrase"]).groupBy("field", "phrase", "label")
              .agg(*_effect(F.when(wins, F.col("label")).otherwise(F.col("today")))).filter(_useful()))
    best = Window.partitionBy("review_id").orderBy(
        (F.col("n_fixed") - F.col("n_broken")).desc(), F.size(F.split("phrase", " ")).desc(), F.length("phrase").desc(), "phrase")
    return (missed.join(judged, ["field", "phrase", "label"]).withColumn("place", F.row_number().over(best))
            .filter(F.col("place") == 1).select("field", F.lit("label").alias("kind"), "label",
                                                forms.phrase_pattern(F.col("phrase")).alias("pattern"), "n_fixed", "n_broken").distinct())


def fields_made_worse(held_out: DataFrame, rules: DataFrame, fields: DataFrame) -> DataFrame:
    """The fields where a catalogue breaks over 1% of the ``held_out`` reviews that agree ``today``."""
    pack = C.load_rule_pack(rules, fields)
    agrees = F.col("today").eqNullSafe(F.col("canonical"))
    still = predicted_value(pack, F.col("field"), F.col("raw_value")).eqNullSafe(F.col("canonical"))
    return (held_out.groupBy("field").agg(F.count_if(agrees).alias("n"), F.count_if(agrees & ~still).alias("n_lost"))
            .filter(F.col("n_lost") > HELD_OUT_LOSS * F.col("n")).select("field"))


def learn_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules to add to the catalogue, in its form, with the reviews that each alone would fix and break.

    Every fifth review is held out: nothing is learned from it, but a field
    whose new rules together break such reviews gets none of them.
    """
    session.checkpoint_root(spark)
    rules, fields = S.read_display_rules(spark, tables_dir), S.read_display_fields(spark, tables_dir)
    pack = C.load_rule_pack(rules, fields)
    field, raw = F.col("field"), F.col("raw_value")
    reviews = (latest_reviews(spark, tables_dir).filter(field.isin(*pack.rule_fields))
               .select("review_id", "field", "raw_value", "canonical", predicted_value(pack, field, raw).alias("today"),
                       predicted_value(replace(pack, labels={}), field, raw).isNotNull().alias("by_extract")).checkpoint())
    held_out = F.col("review_id") % HOLDOUT_MODULUS == 0
    known = reviews.filter(~held_out)
    extracts = extract_proposals(known).checkpoint()
    labels = rules.filter(F.col("kind") == "label").select("field", "label").distinct()
    proposals = extracts.select(*RULE).unionByName(label_proposals(known, extracts, labels))
    last = rules.groupBy("field", "kind").agg(F.max("seq").alias("last"))
    order = Window.partitionBy("field", "kind").orderBy(F.col("n_fixed").desc(), "pattern", "label")
    numbered = (proposals.join(last, ["field", "kind"], "left")
                .withColumn("seq", F.coalesce("last", F.lit(0)) + F.row_number().over(order)).drop("last").checkpoint())
    added = numbered.select((-F.monotonically_increasing_id() - 1).alias("rule_id"), "field", "kind",
                            F.lit(None).cast("string").alias("source"), "label", "pattern", "seq")
    worse = fields_made_worse(reviews.filter(held_out), rules.unionByName(added).checkpoint(), fields)
    return numbered.join(worse, "field", "left_anti").select("field", "kind", "label", "pattern", "seq", "n_fixed", "n_broken")
