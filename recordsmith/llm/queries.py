"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``conversations``.

Each job takes a session and the folder that holds the tables, runs one operator
with its production settings over the whole table and returns one row per
document, conversation or match.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.llm import (chat_format, decontamination, filter_audit, language_id, lexical_search, mixing, pii,
                             quality_rules, secret_scan, set_join, simhash, spans, token_counts, toxicity)
from recordsmith.llm.samples import remainder

SHINGLE, DISTANCE = 3, 2
SOURCE_WEIGHTS, MOST_COPIES = (1, 2, 3), 3
SET_SHINGLE, SET_PERCENT = 5, 85
BEST_DOCUMENTS = 20
TOKENIZER, TOKEN_LIMIT = "byte_bpe_50k.json", 512


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, whether it fails the fixed limits, and whether it is kept."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; a group is named by its smallest id."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE, DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and target of its source."""
    taken = mixing.sample_copies(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MOST_COPIES)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _span_report(docs: DataFrame, found, kinds: tuple[str, ...], by_start: bool) -> DataFrame:
    every = F.concat("f.base", "f.added")
    return docs.select("doc_id", found.alias("f")).select(
        "doc_id", *[spans.count_kind(F.col("f.base"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans.joined(F.col("f.base"), kinds, by_start), 256).alias("base_sha256"),
        spans.joined(every, kinds, by_start).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, and all spans with those of learned formats."""
    docs = read_table(spark, tables_dir, "documents")
    return _span_report(docs, secret_scan.find_secrets(F.col("text"), secret_scan.fit_formats(docs)),
                        secret_scan.KINDS, by_start=True)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from learning."""
    docs, held = read_table(spark, tables_dir, "documents"), remainder(F.col("doc_id"), 3) == 1
    labels = read_table(spark, tables_dir, "labels").filter(~held).select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity_model(docs.filter(~held), labels)
    scored = docs.select("doc_id", held.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, and all spans with those of the tagger."""
    docs = read_table(spark, tables_dir, "documents")
    return _span_report(docs, pii.find_personal_data(F.col("text"), pii.fit_tagger(docs)), pii.KINDS, by_start=False)


def token_totals(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, TOKENIZER), TOKEN_LIMIT)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item, its similarity and place."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what is read back from the result.

    ``conversations`` has ``conv_id, turn, role, text``.
    """
    def digest(text: str, loss: list[dict]) -> dict:
        turns = chat_format.read_turns(text)
        learned = "".join(chat_format.unescape(text[s["start"]:s["end"]]) for s in loss)
        sha = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
        return {"n_turns": len(turns), "turns_sha256": sha("".join(f"{r}\n{t}\n" for r, t in turns)),
                "loss_chars": len(learned), "loss_sha256": sha(learned), "formatted_chars": len(text)}

    @F.arrow_udf("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, "
                 "formatted_chars: bigint>")
    def digests(texts: pa.Array, loss: pa.Array) -> pa.Array:
        return pa.array([digest(*x) for x in zip(texts.to_pylist(), loss.to_pylist(), strict=True)], pa.struct(
            [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
             ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    turns = conversations.select("conv_id", "turn", "role", chat_format.text_part(F.col("text")).alias("parts"))
    return chat_format.format_conversations(turns).select("conv_id", digests("formatted", "loss").alias("d")) \
        .select("conv_id", "d.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs, held = read_table(spark, tables_dir, "documents"), remainder(F.col("doc_id"), 4) == 2
    found = language_id.identify_languages(docs, ~held)
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")


def item_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item by the terms that they share."""
    return lexical_search.search_items(read_table(spark, tables_dir, "documents"),
                                       read_table(spark, tables_dir, "benchmark"), BEST_DOCUMENTS)


def set_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document whose shingle sets are similar, and whether it is the one to keep."""
    found = set_join.set_duplicates(read_table(spark, tables_dir, "documents"), SET_SHINGLE, SET_PERCENT)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes at each step of every order, by language, and its fair share."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
