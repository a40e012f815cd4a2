"""From raw documents to a training mix, in five stages.

Poor documents go, one document of each near-duplicate group stays, documents
with benchmark items go, personal data is masked, and the sources are mixed to
their target weights. Each stage is written as Parquet and read again by the
next, so a lost executor never costs more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordsmith import session
from recordsmith.llm import decontamination, mixing, pii, quality_rules, queries, simhash


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or the learned rules."""
    return quality_rules.keep_good_documents(docs, queries.read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.SHINGLE, queries.DISTANCE)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaking_documents(docs, queries.read_table(spark, tables_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return pii.redact(docs, pii.fit_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, queries.MOST_COPIES)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mixed corpus."""
    folder = session.job_folder(spark, "corpus")
    docs = queries.read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
