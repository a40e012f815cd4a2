"""Streams that watch when shops and listings were last seen: crawl runs and lost listings.

Both keep small summaries as streaming state, one for each site and few minutes
or for each listing, and write the changed ones of every micro-batch. A report is
a view of the current summaries. It can be read at any time while the stream
runs, and messages that arrive late or out of order correct it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith.functions import values as VAL
from recordsmith.operators import route as RT
from recordsmith.plans import display as D
from recordsmith.plans.pipeline import PipelineSpec
from recordsmith.sources import tables as S
from recordsmith.streaming.jobs import WATERMARK, cleaned_stream, upsert_and_read

SLICE = "5 minutes"
LONGEST_PAUSE_S = 30 * 60
LOST_AFTER_DAYS = 7


def site_activity(cleaned: DataFrame, spec: PipelineSpec) -> DataFrame:
    """Messages of each site in slices of a few minutes: ``slice, site``, first and last time and counts."""
    site = VAL.url_host(spec.pack.cols.norm("URL"))
    return (cleaned.withColumn("site", site).filter(F.col("site") != "").withWatermark("ingest_ts", WATERMARK)
            .groupBy(F.window("ingest_ts", SLICE).alias("w"), "site")
            .agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"), F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("status") == RT.ACCEPTED).alias("n_accepted"))
            .select(F.col("w.start").alias("slice"), "site", "first", "last", "n", "n_accepted"))


def crawl_runs(activity: DataFrame, longest_pause_s: int = LONGEST_PAUSE_S) -> DataFrame:
    """Join slices of activity to runs: a pause of more than ``longest_pause_s`` seconds starts a new one.

    A slice is shorter than the pause, so runs never part within one. A site has
    at most a few hundred slices a day, however many messages it sends.
    """
    order = Window.partitionBy("site").orderBy("first")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    starts = F.coalesce(pause > longest_pause_s * 1_000_000, F.lit(True)).cast("int")
    return (activity.withColumn("starts", starts).withColumn("run", F.sum("starts").over(order)).groupBy("site", "run")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n"),
                 F.sum("n_accepted").alias("n_accepted")).drop("run"))


def crawl_runs_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's crawl runs with the messages they brought, rejected ones included, and those accepted."""
    spec = D.display_spec(spark, tables_dir)
    cleaned = cleaned_stream(spark, S.listing_feed_files(tables_dir), spec, fields=("URL",))
    return crawl_runs(upsert_and_read(spark, site_activity(cleaned, spec), ["slice", "site"], "crawl-runs"))


def last_sightings(cleaned: DataFrame, spec: PipelineSpec) -> DataFrame:
    """When each listing was last seen, and its URL once it was accepted: ``key, last_seen, url``.

    Messages that name no listing are gathered under a null key: they too show how far the feed has come.
    """
    named = ~F.coalesce(F.col("reason").isin(*RT.EARLY_REASONS), F.lit(False))
    url = F.when(F.col("status") == RT.ACCEPTED, spec.pack.cols.norm("URL"))
    return (cleaned.select(F.when(named, F.col("key")).alias("key"), "ingest_ts", url.alias("url"))
            .groupBy("key").agg(F.max("ingest_ts").alias("last_seen"), F.max("url").alias("url")))


def lost_listings(sightings: DataFrame, days: int = LOST_AFTER_DAYS) -> DataFrame:
    """Listings last seen more than ``days`` before the newest message; one that returns is no longer among them."""
    now = sightings.agg(F.max("last_seen").alias("now"))
    return (sightings.join(F.broadcast(now), F.col("last_seen") < F.col("now") - F.make_dt_interval(F.lit(days)))
            .filter(F.col("key").isNotNull() & F.col("url").isNotNull()).select("key", "url", "last_seen"))


def lost_listings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that the scraper has not found for a week of ingest time."""
    spec = D.display_spec(spark, tables_dir)
    cleaned = cleaned_stream(spark, S.listing_feed_files(tables_dir), spec, fields=("URL",))
    return lost_listings(upsert_and_read(spark, last_sightings(cleaned, spec), ["key"], "lost-listings"))
