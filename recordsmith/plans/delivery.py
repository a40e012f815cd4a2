"""Delivering cleaned listings: accepted and dead-letter sinks, daily exports, offset-based resumption
and replay of rejects.

Writers take the folder to write; the registered jobs write under a fresh
folder of the shared checkpoint root and return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from recordsmith import session
from recordsmith.functions import values as VAL
from recordsmith.operators import route as RT
from recordsmith.plans import display as D
from recordsmith.plans.pipeline import finish, run_pipeline
from recordsmith.sources import tables as S

EXPORT_SCHEMA = "ingest_date date, key string, msg_id bigint, record string"


def accepted_records(cleaned: DataFrame) -> DataFrame:
    """Accepted rows as sink records: the MD5 key and the record's JSON text."""
    return cleaned.filter(F.col("status") == RT.ACCEPTED).select("key", F.col("record").alias("value"))


def rejected_records(cleaned: DataFrame) -> DataFrame:
    """Rejected rows as dead-letter records: id, key, raw payload (unchanged, nulls kept) and reason."""
    return (cleaned.filter(F.col("status") == RT.REJECTED)
            .select("msg_id", "key", F.col("raw").alias("value"), "reason"))


def write_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted listings as (key, JSON value) records to the accepted folder; returns its content."""
    folder = session.job_folder(spark, "accepted")
    accepted_records(D.clean_listings_batch(spark, tables_dir)).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def write_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected message with its reason and raw payload to the dead-letter folder."""
    folder = session.job_folder(spark, "rejected")
    rejected_records(D.clean_listings_batch(spark, tables_dir)).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def export_accepted_by_day(cleaned: DataFrame, out_dir: str) -> None:
    """Write accepted records partitioned by UTC ingest date; rewriting a date replaces it."""
    rows = (cleaned.filter(F.col("status") == RT.ACCEPTED)
            .select(VAL.utc_date(F.col("ingest_ts")).alias("ingest_date"), "key", "msg_id", "record"))
    # Rebalancing gathers each date into files of a good size and splits large dates over tasks.
    (rows.hint("rebalance", "ingest_date").write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(out_dir))


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything exported so far; the declared schema also reads a folder without any date."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(out_dir).select("ingest_date", "key", "msg_id", "record")


def export_by_ingest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export accepted records to a folder partitioned by ingest date and read it back."""
    folder = session.job_folder(spark, "export-by-ingest-day")
    export_accepted_by_day(D.clean_listings_batch(spark, tables_dir), folder)
    return read_export(spark, folder)


# --- resuming by source offsets ----------------------------------------------

def committed_offsets_frame(spark: SparkSession, committed: Mapping[int, int]) -> DataFrame:
    rows = [(int(p), int(o)) for p, o in committed.items()]
    return spark.createDataFrame(rows, "source_partition int, committed_offset bigint")


def clean_after_offsets(spark: SparkSession, tables_dir: str, committed: Mapping[int, int]) -> DataFrame:
    """Clean only messages after the committed offset of their source partition.

    A partition without a committed offset has nothing processed. The offsets,
    one for each partition of the topic, become a predicate that the scan can
    use to skip what is done.
    """
    spec = D.display_spec(spark, tables_dir)
    part, offset = F.col("source_partition"), F.col("source_offset")
    new = ~part.isin(list(committed)) if committed else F.lit(True)
    for p, done in committed.items():
        new = new | ((part == p) & (offset > done))
    pending = S.read_listing_feed(spark, tables_dir).filter(new)
    keep = ("msg_id", "ingest_ts", "source_partition", "source_offset")
    cleaned = finish(run_pipeline(pending, spec, keep=keep), spec, keep=keep)
    return cleaned.select("msg_id", "ingest_ts", "key", "status", "reason", "raw", "record",
                          "source_partition", "source_offset")


def next_offsets(processed: DataFrame, committed: DataFrame) -> DataFrame:
    """The offsets to commit after ``processed`` is durable: the greatest offset seen per partition."""
    seen = processed.groupBy("source_partition").agg(F.max("source_offset").alias("seen"))
    return (committed.join(seen, "source_partition", "full_outer")
            .select("source_partition",
                    F.greatest(F.col("committed_offset"), F.col("seen")).alias("committed_offset")))


def run_incremental(spark: SparkSession, tables_dir: str, out_dir: str, offsets_dir: str) -> DataFrame:
    """One resumable run: clean what is new, write it durably, then commit the next offsets.

    The offsets table holds one row per (run, source_partition); the latest
    run is the committed state. Offsets are appended only after the run's
    output is written, so a crash before the commit makes the next run redo
    the same messages into the same output folder (overwritten), never skip
    them.
    """
    history = _read_offsets(spark, offsets_dir)
    last = history.agg(F.max("run")).first()[0] if history is not None else None
    run_id = 0 if last is None else last + 1
    committed = {} if last is None else {r["source_partition"]: r["committed_offset"]
                                         for r in history.filter(F.col("run") == last).collect()}
    cleaned = clean_after_offsets(spark, tables_dir, committed)
    cleaned.write.mode("overwrite").parquet(f"{out_dir}/run={run_id}")
    written = spark.read.parquet(f"{out_dir}/run={run_id}")
    (next_offsets(written, committed_offsets_frame(spark, committed)).withColumn("run", F.lit(run_id))
     .write.mode("append").parquet(offsets_dir))
    return written


def _read_offsets(spark: SparkSession, offsets_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema("run int, source_partition int, committed_offset bigint").parquet(offsets_dir)
    except AnalysisException:
        return None


def incremental_by_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume cleaning after the last committed offsets; a first run (nothing committed) cleans everything."""
    folder = session.job_folder(spark, "incremental")
    return run_incremental(spark, tables_dir, f"{folder}/out", f"{folder}/offsets")


# --- replay ------------------------------------------------------------------

def replay(spark: SparkSession, dead_letters: DataFrame, tables_dir: str) -> DataFrame:
    """Clean dead-letter records (msg_id, key, value, reason) again under the current catalogue."""
    spec = D.display_spec(spark, tables_dir)
    messages = dead_letters.select("msg_id", "key", "value", F.col("reason").alias("old_reason"))
    again = run_pipeline(messages, spec, keep=("msg_id", "old_reason"), fields=())
    return again.select("msg_id", "old_reason", "status", "reason", "key")


def reprocess_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every rejected message through the cleaning and report its new outcome."""
    spec = D.display_spec(spark, tables_dir)
    feed = S.read_listing_feed(spark, tables_dir).withColumn("message_key", F.col("key"))
    cleaned = run_pipeline(feed, spec, keep=("msg_id", "message_key"), fields=())
    # The message's own key goes in again: a late reject may become an early one, which keeps it.
    dead_letters = (cleaned.filter(F.col("status") == RT.REJECTED)
                    .select("msg_id", F.col("message_key").alias("key"), F.col("raw").alias("value"), "reason"))
    return replay(spark, dead_letters, tables_dir)
