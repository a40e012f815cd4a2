"""Structured Streaming jobs over the listing feed.

The cleaning is stateless and narrow, so the batch plan runs unchanged on a
stream. Outputs:

* cleaned rows go to one file sink partitioned by ``status``: the
  ``status=accepted`` folder is the accepted sink and ``status=rejected`` the
  dead-letter sink. The file sink's commit log makes each micro-batch appear
  exactly once, across failures and restarts from the checkpoint.
* windowed counts run in update mode into an upsert folder: every
  micro-batch writes its changed groups to ``batch=<id>`` (overwritten on
  retry, so idempotent), and readers take each group's row from the latest
  batch. Every so many batches one holds the current row of all groups, so
  that readers need none before it.

The jobs read a feed stored as one file or as a folder of files, and one
without rows gives results without rows.

Every job keeps its checkpoint and sinks under a folder of the session's
shared checkpoint root (see :mod:`recordsmith.session`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordsmith import session
from recordsmith.functions import values as VAL
from recordsmith.operators import parse as P
from recordsmith.operators import route as RT
from recordsmith.plans import display as D
from recordsmith.plans.pipeline import PipelineSpec, finish, run_pipeline
from recordsmith.sources import tables as S

WATERMARK = "31 days"
CLEANED_SCHEMA = ("msg_id bigint, ingest_ts timestamp, key string, reason string, raw string, record string, "
                  "status string")
CLEANED_COLUMNS = ["msg_id", "ingest_ts", "key", "status", "reason", "raw", "record"]
FULL_BATCH_EVERY = 50


def cleaned_stream(spark: SparkSession, source: str, spec: PipelineSpec, max_files_per_trigger: int | None = None,
                   fields: Sequence[str] | None = None) -> DataFrame:
    """The feed read as a stream and cleaned: public columns plus the working columns (of ``fields``, if given)."""
    return run_pipeline(S.read_listing_feed_stream(spark, source, max_files_per_trigger), spec, fields=fields)


def start_cleaning(spark: SparkSession, source: str, sink_dir: str, checkpoint_dir: str, spec: PipelineSpec,
                   available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the continuous cleaning job: append every cleaned message to the status-partitioned sink."""
    cleaned = finish(cleaned_stream(spark, source, spec, max_files_per_trigger), spec)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .partitionBy("status")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_cleaning_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Everything the cleaning job has committed, read through the sink's commit log."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(sink_dir).select(*CLEANED_COLUMNS)


def accepted_sink_view(sink: DataFrame) -> DataFrame:
    """The accepted sink as (key, JSON value) records."""
    return sink.filter(F.col("status") == RT.ACCEPTED).select("key", F.col("record").alias("value"))


def rejected_sink_view(sink: DataFrame) -> DataFrame:
    """The dead-letter sink: message id, key, raw value and reason."""
    return (sink.filter(F.col("status") == RT.REJECTED)
            .select("msg_id", "key", F.col("raw").alias("value"), "reason"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def clean_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the feed as a stream into the accepted and rejected sinks; returns what the sinks hold."""
    spec = D.display_spec(spark, tables_dir)
    folder = session.job_folder(spark, "clean-listings-stream")
    _run(start_cleaning(spark, S.listing_feed_files(tables_dir), f"{folder}/sink", f"{folder}/checkpoint", spec))
    return read_cleaning_sink(spark, f"{folder}/sink")


# --- stateful jobs -----------------------------------------------------------

def start_upsert(df: DataFrame, keys: Sequence[str], out_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Run an update-mode aggregation by ``keys``, writing each micro-batch's changed groups to ``batch=<id>``.

    Every ``FULL_BATCH_EVERY``-th batch holds the current row of every group.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FULL_BATCH_EVERY == 0:
            earlier = _upserts(batch.sparkSession, out_dir, batch.schema, batch_id - 1)
            batch = _latest(earlier.unionByName(batch.withColumn("batch", F.lit(batch_id))), keys)
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = (df.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _upserts(spark: SparkSession, out_dir: str, schema: T.StructType, last: int | None = None) -> DataFrame:
    """Changed groups with their ``batch``, from the newest full batch on; ``last`` leaves out later batches."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    rows = spark.read.schema(stored).parquet(out_dir)
    if last is None:
        last = rows.agg(F.max("batch")).first()[0] or 0
    return rows.filter(F.col("batch").between(last - last % FULL_BATCH_EVERY, last))


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]))


def read_upserts(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current row of each group: the one from the latest micro-batch that updated it."""
    return _latest(_upserts(spark, out_dir, schema), keys).select(*schema.names)


def upsert_and_read(spark: SparkSession, df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Run an update-mode stream to completion into a fresh upsert folder and read its current rows."""
    folder = session.job_folder(spark, name)
    # A feed without files starts no batch; an empty one makes the folder readable.
    spark.createDataFrame([], df.schema).write.parquet(f"{folder}/out/batch=0")
    _run(start_upsert(df, keys, f"{folder}/out", f"{folder}/checkpoint"))
    return read_upserts(spark, f"{folder}/out", keys, df.schema)


def append_and_read(spark: SparkSession, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Run an append-mode stream to completion into a fresh file sink and read it back."""
    folder = session.job_folder(spark, name)
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/sink").option("checkpointLocation", f"{folder}/checkpoint")
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _run(writer.start())
    return spark.read.schema(df.schema).parquet(f"{folder}/sink")


def dedup_redelivered_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop redelivered messages before cleaning, with deduplication state bounded by a watermark."""
    session.prepare(spark)
    feed = S.read_listing_feed_stream(spark, S.listing_feed_files(tables_dir))
    deduped = feed.withWatermark("ingest_ts", WATERMARK).dropDuplicatesWithinWatermark(["msg_id"])
    out = append_and_read(spark, deduped, "dedup-redelivered-stream")
    return out.select(*[f.name for f in S.LISTING_FEED_SCHEMA.fields])


def _hourly(cleaned: DataFrame, *extra) -> DataFrame:
    return cleaned.withWatermark("ingest_ts", WATERMARK).groupBy(F.window("ingest_ts", "1 hour"), *extra)


def status_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly outcome counts as a stream; returns the final count per (hour, status, reason)."""
    spec = D.display_spec(spark, tables_dir)
    cleaned = cleaned_stream(spark, S.listing_feed_files(tables_dir), spec, fields=())
    counts = (_hourly(cleaned, "status", "reason").agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("window_start"), "status", "reason", "n"))
    return upsert_and_read(spark, counts, ["window_start", "status", "reason"], "status-counts-hourly")


def status_counts_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned messages per ingest hour and outcome, counted continuously with watermark-bounded state."""
    return status_counts_stream(spark, tables_dir)


def reject_rate_alerts_stream(spark: SparkSession, tables_dir: str, min_rows: int = 20,
                              max_share: float = 0.2) -> DataFrame:
    """Ingest hours whose share of rejected messages is unusually high, from the streaming hourly counts."""
    counts = status_counts_stream(spark, tables_dir)
    per_hour = counts.groupBy("window_start").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("status") == RT.REJECTED, F.col("n")).otherwise(0)).alias("n_rejected"))
    # top reason among the hour's rejects: most rows, ties to the alphabetically first
    top = (counts.filter(F.col("reason").isNotNull())
           .groupBy("window_start")
           .agg(F.min_by(F.col("reason"), F.struct((F.lit(0) - F.col("n")).alias("neg"),
                                                  F.col("reason").alias("r"))).alias("top_reason")))
    share = F.col("n_rejected") / F.col("n")
    return (per_hour.join(top, "window_start", "left")
            .filter((F.col("n") >= min_rows) & (share > max_share))
            .select("window_start", "n", "n_rejected", share.alias("share"), "top_reason"))


def distinct_keys_hourly_stream_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys per ingest hour, estimated continuously with HyperLogLog++ state."""
    spec = D.display_spec(spark, tables_dir)
    cleaned = (cleaned_stream(spark, S.listing_feed_files(tables_dir), spec, fields=())
               .filter(F.col("key").isNotNull()))
    counts = (_hourly(cleaned).agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.approx_count_distinct("key", rsd=0.01).cast("double").alias("approx_keys"))
              .select(F.col("window.start").alias("window_start"), "n_rows", "approx_keys"))
    return upsert_and_read(spark, counts, ["window_start"], "distinct-keys-hourly")


def late_scrapes_stream(spark: SparkSession, tables_dir: str, max_lag_s: int = 3600) -> DataFrame:
    """Messages whose scrape happened more than an hour before ingest, flagged as they arrive (no state)."""
    spec = D.display_spec(spark, tables_dir)
    cleaned = cleaned_stream(spark, S.listing_feed_files(tables_dir), spec)
    t = VAL.scrape_seconds(spec.pack.cols.norm("FoundTime"))
    lag = VAL.epoch_seconds_floor(F.col("ingest_ts")) - t
    # "more than max_lag_s after" compares exact microseconds; lag_s itself is rounded down
    exact_late = (F.unix_micros(F.col("ingest_ts")) - t * F.lit(1_000_000)) > F.lit(max_lag_s * 1_000_000)
    late = (cleaned.filter(F.col("_rec").isNotNull() & t.isNotNull() & exact_late)
            .select("msg_id", "key", F.timestamp_seconds(t).alias("scraped_at"), "ingest_ts", lag.alias("lag_s")))
    return append_and_read(spark, late, "late-scrapes-stream")


def new_products_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product key once, the first time an accepted listing for it arrives (seen keys in checkpointed state)."""
    spec = D.display_spec(spark, tables_dir)
    cleaned = cleaned_stream(spark, S.listing_feed_files(tables_dir), spec)
    firsts = (cleaned.filter((F.col("status") == RT.ACCEPTED) & F.col("key").isNotNull())
              .select("key", "msg_id", "ingest_ts", P.record_json(F.col("_rec"), spec.pack).alias("record"))
              .dropDuplicates(["key"]))
    return append_and_read(spark, firsts, "new-products-stream")
