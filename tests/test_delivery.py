"""Resuming by offsets cleans each message once, also when a run finds nothing."""

from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.plans import delivery
from recordsmith.sources import tables as S


def test_resume_after_new_messages(spark, small_tables):
    folder = session.job_folder(spark, "resume")
    for name in ("display_rules", "display_fields"):
        spark.read.parquet(f"{small_tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    feed = S.read_listing_feed(spark, small_tables).dropDuplicates(["source_partition", "source_offset"]).limit(60).checkpoint()
    middle = feed.agg(F.percentile_approx("source_offset", 0.5)).first()[0]
    first = F.col("source_offset") <= middle
    ids = lambda df: sorted(r[0] for r in df.select("msg_id").collect())
    run = lambda: ids(delivery.run_incremental(spark, folder, f"{folder}/out", f"{folder}/offsets"))
    target = f"{folder}/listing_feed.parquet"
    feed.limit(0).write.parquet(target)
    assert run() == []
    feed.filter(first).write.mode("append").parquet(target)
    assert run() == ids(feed.filter(first))
    feed.filter(~first).write.mode("append").parquet(target)
    assert run() == ids(feed.filter(~first))
    assert run() == []
