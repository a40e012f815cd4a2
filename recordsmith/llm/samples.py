"""Bounded, repeatable samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.operators.sequence import top_k_per_group


def remainder(doc_id: Column, modulus: int) -> Column:
    """CRC-32 of the id as text, modulo a number: splits documents for learning and testing."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(modulus))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, most_chars: int = 1 << 24) -> DataFrame:
    """Up to ``per_label`` documents of each label, with ``doc_id, text, label``.

    ``labels`` has ``doc_id, label``. The choice follows a hash of the id, so it
    is repeatable and blind to the text. Ids are chosen first and, as their
    number is bounded, sent to where the texts are; an id that repeats keeps one
    row. Documents are taken in that order while their texts together have at
    most ``most_chars`` characters, which bounds what a model is fitted on.
    """
    session.checkpoint_root(docs.sparkSession)
    ids = labels.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id") \
        .agg(F.max("label").alias("label"))
    chosen = (top_k_per_group(ids, ["label"], [F.xxhash64("doc_id"), F.col("doc_id")], per_label)
              .select(F.col("doc_id").alias("chosen_id"), "label"))
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
             .groupBy("doc_id", "label").agg(F.min("text").alias("text")).checkpoint())
    order = Window.orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sizes = texts.select("doc_id", F.sum(F.coalesce(F.length("text"), F.lit(0))).over(order).alias("so_far"))
    fitting = sizes.filter(F.col("so_far") <= most_chars).select("doc_id")
    return texts.join(F.broadcast(fitting), "doc_id")
