"""The keyed store of cleaned listings: merge, change capture, deduplication and product clusters.

The store is keyed by the MD5 key. Merging reduces the feed to one candidate
per key first (partial aggregation, so a frequent product costs one row per
task before the shuffle) and then joins two key-unique sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith import session
from recordsmith.functions import values as VAL
from recordsmith.operators import normalize as N
from recordsmith.operators import parse as P
from recordsmith.operators import route as RT
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.components import connected_components
from recordsmith.plans import display as D
from recordsmith.plans import reports as REP
from recordsmith.plans.pipeline import run_pipeline
from recordsmith.sources import tables as S

LOADED_SCHEMA = ("key string, url string, model_number string, found_time string, version int, stored_at timestamp, "
                 "record string, change string")


def latest_accepted(accepted: DataFrame) -> DataFrame:
    """The most recently scraped record of each key; equal times go to the greatest message id."""
    rank = F.struct(F.col("t").isNotNull().alias("known"), F.col("t"), F.col("msg_id"))
    chosen = F.struct("msg_id", "found_time", "t", "ingest_ts", F.col("_rec").alias("rec"))
    return (accepted.groupBy("key")
            .agg(F.max_by(chosen, rank).alias("_c"), F.count(F.lit(1)).alias("n_records"))
            .select("key", F.col("_c.msg_id").alias("msg_id"), F.col("_c.found_time").alias("found_time"),
                    F.col("_c.t").alias("t"), F.col("_c.ingest_ts").alias("ingest_ts"), "n_records",
                    F.col("_c.rec").alias("_rec")))


def _latest(spark: SparkSession, tables_dir: str):
    acc, spec = REP._accepted_records(spark, tables_dir)
    return latest_accepted(acc), spec


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = S.read_stored_displays(spark, tables_dir)
    return stored.select(*[F.col(c).alias(f"s_{c}") for c in stored.columns]) \
        .withColumn("s_t", VAL.scrape_seconds(F.col("s_found_time")))


def _newer(t_new: F.Column, t_old: F.Column) -> F.Column:
    """True when a candidate time beats a stored one; unknown ranks lowest and ties keep the stored row."""
    return t_new.isNotNull() & (t_old.isNull() | (t_new > t_old))


STORE_COLUMNS = ["key", "url", "model_number", "found_time", "version", "stored_at", "record"]


def merge_store(stored: DataFrame, latest: DataFrame, pack: RulePack) -> DataFrame:
    """The store after a load, with ``change``: insert, update or keep for loaded keys, null for the others.

    ``stored`` has ``STORE_COLUMNS`` with the record as JSON, ``latest`` comes
    from :func:`latest_accepted`. The most recent scrape wins and ties keep the
    stored row, so loading the same records again changes nothing.
    """
    old = stored.select(*[F.col(c).alias(f"s_{c}") for c in STORE_COLUMNS])
    both = old.join(latest, old["s_key"] == latest["key"], "full_outer")
    in_store, has_new = F.col("s_key").isNotNull(), F.col("key").isNotNull()
    newer = _newer(F.col("t"), VAL.scrape_seconds(F.col("s_found_time")))
    change = F.when(has_new & ~in_store, "insert").when(has_new & newer, "update").when(has_new, "keep")
    take_new = F.coalesce(change.isin("insert", "update"), F.lit(False))
    rec = F.col("_rec")
    return both.select(
        F.coalesce(F.col("s_key"), F.col("key")).alias("key"),
        F.when(take_new, N.record_leaf(pack, rec, "URL")).otherwise(F.col("s_url")).alias("url"),
        F.when(take_new, N.record_leaf(pack, rec, "ModelNumber")).otherwise(F.col("s_model_number")).alias("model_number"),
        F.when(take_new, F.col("found_time")).otherwise(F.col("s_found_time")).alias("found_time"),
        F.when(take_new & in_store, F.col("s_version") + 1).when(take_new, F.lit(1))
        .otherwise(F.col("s_version")).cast("int").alias("version"),
        F.when(take_new, F.col("ingest_ts")).otherwise(F.col("s_stored_at")).alias("stored_at"),
        F.when(take_new, P.record_json(rec, pack)).otherwise(F.col("s_record")).alias("record"), change.alias("change"))


def stored_records(spark: SparkSession, tables_dir: str, pack: RulePack) -> DataFrame:
    """The keyed store as it is, with records as JSON."""
    stored = S.read_stored_displays(spark, tables_dir)
    return stored.withColumn("record", P.record_json(F.col("record"), pack)).select(*STORE_COLUMNS)


def upsert_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest accepted listing of each key into the store; the most recent scrape wins."""
    latest, spec = _latest(spark, tables_dir)
    return merge_store(stored_records(spark, tables_dir, spec.pack), latest, spec.pack).select(*STORE_COLUMNS)


def daily_store_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed into the store day by day and log what each load changed.

    The feed is cleaned once and lies by ingest date: accepted records to load,
    rejected messages with their reason. Each load writes the store anew into a
    folder of its own, from the one before, so a load that failed or is repeated
    overwrites nothing else.
    """
    spec = D.display_spec(spark, tables_dir)
    pack, cols = spec.pack, spec.pack.cols
    folder = session.job_folder(spark, "daily-store-loads")
    cleaned = run_pipeline(S.read_listing_feed(spark, tables_dir), spec, fields=("FoundTime",), record=True)
    dated = cleaned.select(VAL.utc_date(F.col("ingest_ts")).alias("ingest_date"), "msg_id", "ingest_ts", "key", "status", "reason",
                           F.when(F.col("status") == RT.REJECTED, F.col("raw")).alias("raw"),
                           cols.norm("FoundTime").alias("found_time"), F.when(F.col("status") == RT.ACCEPTED, F.col("_rec")).alias("_rec"))
    # Rebalancing gathers each date into files of a good size and splits large dates over tasks.
    dated.hint("rebalance", "ingest_date").write.partitionBy("ingest_date", "status").parquet(f"{folder}/feed")
    feed = spark.read.schema(T.StructType([*dated.schema])).parquet(f"{folder}/feed")
    messages = (feed.groupBy("ingest_date", "msg_id").agg(F.count(F.lit(1)).alias("n"), F.max("status").alias("status"))
                .groupBy("ingest_date").agg(
                    F.count(F.lit(1)).alias("n_messages"), (F.sum("n") - F.count(F.lit(1))).alias("n_redelivered"),
                    F.count_if(F.col("status") == RT.ACCEPTED).alias("n_accepted"),
                    F.count_if(F.col("status") == RT.REJECTED).alias("n_rejected")).checkpoint())
    store = stored_records(spark, tables_dir, pack)
    for (date,) in messages.select("ingest_date").orderBy("ingest_date").collect():
        accepted = (feed.filter((F.col("ingest_date") == date) & (F.col("status") == RT.ACCEPTED) & F.col("key").isNotNull())
                    .withColumn("t", VAL.scrape_seconds(F.col("found_time"))))
        path = f"{folder}/store/load_date={date}"
        merge_store(store, latest_accepted(accepted), pack).write.mode("overwrite").parquet(path)
        store = spark.read.schema(LOADED_SCHEMA).parquet(path)
    count = lambda change: F.count_if(F.col("change") == change)
    # An empty load of no date makes the folder readable when the feed has no rows.
    spark.createDataFrame([], LOADED_SCHEMA).write.parquet(f"{folder}/store/load_date=__HIVE_DEFAULT_PARTITION__")
    loads = (spark.read.schema(f"{LOADED_SCHEMA}, load_date date").parquet(f"{folder}/store").groupBy("load_date")
             .agg(count("insert").alias("n_inserted"), count("update").alias("n_updated"), count("keep").alias("n_kept"),
                  F.count(F.lit(1)).alias("n_store")))
    return (messages.join(loads, F.col("ingest_date") == F.col("load_date"), "left")
            .select("ingest_date", "n_messages", "n_redelivered", "n_accepted", "n_rejected",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_inserted", "n_updated", "n_kept", "n_store")]))


def store_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each key's latest accepted listing against the store: insert, update, unchanged or stale."""
    latest, spec = _latest(spark, tables_dir)
    pack = spec.pack
    stored = _stored(spark, tables_dir)
    joined = latest.join(stored, latest["key"] == stored["s_key"], "left")
    compared = [f.name for f in pack.output_fields if f.name != "FoundTime"]
    differs = {n: ~N.record_leaf(pack, F.col("_rec"), n).eqNullSafe(N.record_leaf(pack, F.col("s_record"), n))
               for n in compared}
    filled = {n: N.record_leaf(pack, F.col("_rec"), n).isNotNull() for n in compared}
    any_diff = F.lit(False)
    for c in differs.values():
        any_diff = any_diff | c
    in_store = F.col("s_key").isNotNull()
    change = (F.when(~in_store, F.lit("insert"))
              .when(~_newer(F.col("t"), F.col("s_t")), F.lit("stale"))
              .when(~any_diff, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    listed = lambda conds: F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in conds.items()]), lambda x: x.isNotNull())
    changed = (F.when(change == "insert", listed(filled))
               .when(change == "update", listed(differs))
               .otherwise(F.array().cast("array<string>")))
    return joined.select("key", change.alias("change"), changed.alias("changed_fields"), "found_time")


# Reference SQL (DuckDB, tables as views): one row per message id; copies are identical.
DEDUP_REDELIVERED_SQL = """
SELECT DISTINCT msg_id, source_partition, source_offset, ingest_ts, key, value
FROM listing_feed
"""

# Reference SQL (DuckDB): groups of distinct messages with byte-identical non-empty values.
CONTENT_DUPLICATES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, value FROM listing_feed WHERE value IS NOT NULL AND value <> '')
SELECT md5(value) AS value_md5, count(*) AS n_messages, min(msg_id) AS first_msg_id,
       list_sort(list(msg_id)) AS msg_ids
FROM m GROUP BY value HAVING count(*) >= 2
"""


def dedup_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id: redelivered copies removed, resent content kept."""
    return S.read_listing_feed(spark, tables_dir).dropDuplicates(["msg_id"])


def content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct messages that carry byte-identical values.

    Grouping is by two independent digests of the value (MD5 and SHA-256)
    rather than by the text, so only 100 bytes per message are shuffled.
    """
    values = S.read_listing_feed(spark, tables_dir).filter(F.col("value").isNotNull() & (F.col("value") != ""))
    digests = (values.select("msg_id", F.md5("value").alias("value_md5"), F.sha2("value", 256).alias("_sha"))
               .dropDuplicates(["msg_id"]))
    return (digests.groupBy("value_md5", "_sha")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("msg_id").alias("first_msg_id"),
                 F.sort_array(F.collect_list("msg_id")).alias("msg_ids"))
            .filter(F.col("n_messages") >= 2)
            .drop("_sha"))


def product_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of keys linked by a shared model or URL base.

    The graph is kept bipartite (key - attribute edges), never expanded into
    key pairs. Keys are hex digits, which sort before the marks of attributes,
    so the smallest node of a component is its smallest key.
    """
    session.checkpoint_root(spark)
    cleaned, spec = D.cleaned_feed(spark, tables_dir, fields=("ModelNumber", "URL"))
    cols = spec.pack.cols
    keyed = (REP._accepted(cleaned).filter(F.col("key").isNotNull())
             .select("key", VAL.model_key(cols.norm("ModelNumber")).alias("model"),
                     VAL.url_base(cols.norm("URL")).alias("base")).distinct().checkpoint())
    edges = (keyed.select("key", F.explode(F.array(F.concat(F.lit("m:"), "model"), F.concat(F.lit("u:"), "base"))).alias("attr"))
             .filter(F.col("attr").isNotNull()))
    members = connected_components(edges, "key", "attr").withColumnRenamed("node", "key")
    labels = (keyed.select("key").distinct().join(members, "key", "left")
              .select("key", F.coalesce("component", "key").alias("cluster_id")))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("key", "cluster_id", "cluster_size")
