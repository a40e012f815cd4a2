"""Label suggestions for raw values the rules cannot resolve, learned from reviewed examples.

The model is a multinomial naive Bayes over character trigrams and words of
the lower-cased raw text, per field, restricted to the labels the catalogue
declares for that field. Training is a Spark aggregation into a small table
of (field, label, feature, count); prediction joins a value's features to
that table, so only labels sharing a feature with the value are scored, and
no pair of values is ever compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.plans import reports as REP
from recordsmith.plans.reviews import latest_reviews
from recordsmith.sources import tables as S

LABEL_FIELDS = ("Brand", "Resolution", "PanelType", "AdaptiveSync",
                "RemovableStand", "PivotAdjustment", "SwivelAdjustment", "TiltAdjustment")
HOLDOUT_MODULUS = 5


def features(raw: Column) -> Column:
    """Character trigrams (padded with spaces) and words of the lower-cased, punctuation-free text."""
    clean = F.trim(F.regexp_replace(F.lower(raw), r"[^\p{L}\p{N}]+", " "))
    padded = F.concat(F.lit(" "), clean, F.lit(" "))
    n = F.length(padded)
    grams = F.when(n >= 3, F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.concat(F.lit("g:"), F.substring(padded, i, 3))))
    words = F.transform(F.filter(F.split(clean, " "), lambda w: w != ""), lambda w: F.concat(F.lit("w:"), w))
    return F.array_distinct(F.concat(F.coalesce(grams, F.array().cast("array<string>")), words))


def catalogue_labels(rules: DataFrame) -> DataFrame:
    return (rules.filter((F.col("kind") == "label") & F.col("label").isNotNull())
            .select("field", "label").distinct())


def train(examples: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the model on (field, raw, label) examples whose label the catalogue declares.

    The label text itself is added as one more example of its label, so every
    declared label has a profile.
    """
    usable = examples.join(F.broadcast(labels), ["field", "label"])
    seeded = usable.unionByName(labels.select("field", F.col("label").alias("raw"), "label"))
    feats = seeded.select("field", "label", F.explode(features(F.col("raw"))).alias("feature"))
    return feats.groupBy("field", "label", "feature").agg(F.count(F.lit(1)).alias("n"))


def predict(model: DataFrame, queries: DataFrame, id_col: str) -> DataFrame:
    """Best label and its posterior share for each (id, field, raw); no row when no label shares a feature."""
    totals = model.groupBy("field", "label").agg(F.sum("n").alias("label_total"), F.count(F.lit(1)).alias("_nf"))
    vocab = model.groupBy("field").agg(F.count_distinct("feature").alias("vocab"),
                                       F.count_distinct("label").alias("n_labels"))
    q = queries.select(id_col, "field", F.explode(features(F.col("raw"))).alias("feature"))
    q_len = q.groupBy(id_col, "field").agg(F.count(F.lit(1)).alias("q_len"))
    hits = (q.join(model, ["field", "feature"])
            .groupBy(id_col, "field", "label").agg(F.sum(F.log(F.col("n") + 1)).alias("hit_score")))
    scored = (hits.join(totals, ["field", "label"]).join(vocab, "field").join(q_len, [id_col, "field"])
              .withColumn("score", F.col("hit_score") - F.col("q_len") * F.log(F.col("label_total") + F.col("vocab"))))
    w = Window.partitionBy(id_col)
    ranked = (scored.withColumn("_max", F.max("score").over(w))
              .withColumn("_z", F.sum(F.exp(F.col("score") - F.col("_max"))).over(w)))
    best = ranked.withColumn("_rank", F.row_number().over(w.orderBy(F.col("score").desc(), F.col("label").asc())))
    return (best.filter(F.col("_rank") == 1)
            .select(id_col, F.col("label").alias("suggestion"),
                    (F.lit(1.0) / F.col("_z")).alias("confidence")))


def _reviews_for_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (latest_reviews(spark, tables_dir)
            .filter(F.col("field").isin(*LABEL_FIELDS) & F.col("canonical").isNotNull()))


def fit_model(spark: SparkSession, tables_dir: str, model_dir: str) -> str:
    """Train on reviews whose id is not held out and save the model table to ``model_dir``."""
    reviews = _reviews_for_training(spark, tables_dir)
    training = (reviews.filter(F.col("review_id") % HOLDOUT_MODULUS != 0)
                .select("field", F.col("raw_value").alias("raw"), F.col("canonical").alias("label")))
    labels = catalogue_labels(S.read_display_rules(spark, tables_dir))
    train(training, labels).write.mode("overwrite").parquet(model_dir)
    return model_dir


def _suggest(spark: SparkSession, model_dir: str, queries: DataFrame, id_col: str) -> DataFrame:
    """The queries with the saved model's suggestion and confidence, null where it has none."""
    return queries.join(predict(spark.read.parquet(model_dir), queries, id_col), id_col, "left")


def train_label_suggester(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on reviewed examples and report predictions for the held-out reviews (review_id % 5 = 0)."""
    model_dir = f"{session.job_folder(spark, 'label-suggester')}/model"
    fit_model(spark, tables_dir, model_dir)
    held = (_reviews_for_training(spark, tables_dir).filter(F.col("review_id") % HOLDOUT_MODULUS == 0)
            .select("review_id", "field", F.col("raw_value").alias("raw"), "canonical"))
    out = _suggest(spark, model_dir, held, "review_id")
    return out.select("review_id", "field", F.col("raw").alias("raw_value"), "canonical",
                      F.col("suggestion").alias("predicted"))


def suggest_labels_for_unresolved(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Suggest a catalogue label, with a confidence, for every unresolved raw value of the label fields."""
    if model_dir is None:
        model_dir = fit_model(spark, tables_dir, f"{session.job_folder(spark, 'label-suggester')}/model")
    unresolved = (REP.unresolved_values(spark, tables_dir)
                  .filter(F.col("field").isin(*LABEL_FIELDS))
                  .withColumn("_qid", F.concat_ws("\u0000", "field", "raw")))
    out = _suggest(spark, model_dir, unresolved.select("_qid", "field", "raw", "n"), "_qid")
    return out.select("field", "raw", "n", "suggestion", "confidence")
