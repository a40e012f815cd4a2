"""Streaming cleaning equals batch, and a stopped and restarted job neither loses nor repeats messages."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recordsmith.plans import display
from recordsmith.sources import tables as S
from recordsmith.streaming import jobs


def _multiset(rows):
    return sorted((r["msg_id"], r["key"] or "", r["status"], r["reason"] or "",
                   json.dumps(json.loads(r["record"]), sort_keys=True) if r["record"] else "") for r in rows)


def test_stream_equals_batch(spark, small_tables):
    batch = display.clean_listings_batch(spark, small_tables).collect()
    stream = jobs.clean_listings_stream(spark, small_tables).collect()
    assert _multiset(stream) == _multiset(batch)


STREAMS = [jobs.clean_listings_stream, jobs.dedup_redelivered_stream, jobs.status_counts_hourly_stream,
           jobs.reject_rate_alerts_stream, jobs.distinct_keys_hourly_stream_approx, jobs.late_scrapes_stream,
           jobs.new_products_stream]


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_feed_as_one_file_as_a_folder_and_empty(spark, small_tables, tables_with, job):
    feed = S.read_listing_feed(spark, small_tables)
    limits = {"min_rows": 1, "max_share": 0} if job is jobs.reject_rate_alerts_stream else {}
    one = job(spark, small_tables, **limits)
    folder = job(spark, tables_with(listing_feed=feed.repartition(5)), **limits)
    empty = job(spark, tables_with(listing_feed=feed.limit(0)), **limits)
    assert one.schema == folder.schema == empty.schema
    # Which of a product's messages arrives first depends on the order of the files.
    kept = ["key"] if job is jobs.new_products_stream else one.columns
    rows = lambda df: sorted(map(str, df.select(*kept).collect()))
    assert rows(one) == rows(folder) != []
    assert rows(empty) == []


def test_upsert_folder_with_full_batches(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(jobs, "FULL_BATCH_EVERY", 3)
    source, out = tmp_path / "source", str(tmp_path / "out")
    schema = "k string, v long"
    for i in range(8):
        spark.createDataFrame([("all", i), (f"k{i}", 1)], schema).coalesce(1).write.parquet(f"{source}/{i}")
        sums = spark.readStream.schema(schema).parquet(f"{source}/*").groupBy("k").agg(F.sum("v").alias("v"))
        jobs.start_upsert(sums, ["k"], out, str(tmp_path / "checkpoint")).awaitTermination()
        got = {r["k"]: r["v"] for r in jobs.read_upserts(spark, out, ["k"], sums.schema).collect()}
        assert got == {"all": i * (i + 1) // 2, **{f"k{j}": 1 for j in range(i + 1)}}
    assert spark.read.parquet(f"{out}/batch=6").count() == 8


def test_restart_from_checkpoint_is_exactly_once(spark, small_tables):
    spec = display.display_spec(spark, small_tables)
    work = tempfile.mkdtemp(prefix="run-restart-")
    source, sink, ckpt = (os.path.join(work, n) for n in ("source", "sink", "checkpoint"))
    feed = S.read_listing_feed(spark, small_tables)
    day = F.dayofmonth("ingest_ts")
    slices = [feed.filter(day <= 10), feed.filter((day > 10) & (day <= 20)), feed.filter(day > 20)]
    for i, part in enumerate(slices):
        part.coalesce(1).write.parquet(os.path.join(source, f"slice={i}"))
        query = jobs.start_cleaning(spark, source, sink, ckpt, spec)
        query.awaitTermination()
        if i == 1:  # an extra restart with nothing new
            jobs.start_cleaning(spark, source, sink, ckpt, spec).awaitTermination()
    got = jobs.read_cleaning_sink(spark, sink).collect()
    batch = display.clean_listings_batch(spark, small_tables).collect()
    assert _multiset(got) == _multiset(batch)
