"""What changed: versions of a listing, the effect of a catalogue change, and fields that a shop stopped filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import values as VAL
from recordsmith.operators import catalog as C
from recordsmith.operators import normalize as N
from recordsmith.operators import parse as P
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.sequence import running_total, with_previous
from recordsmith.plans import display as D
from recordsmith.plans import reports as REP
from recordsmith.plans.pipeline import PipelineSpec, run_pipeline
from recordsmith.sources import tables as S

FEWEST_ROWS, USUAL_DAYS = 20, 7


def record_versions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, RulePack]:
    """``key, version, first, n_scrapes, _rec``: every version of each listing's record, from its first scrape time on.

    Scrapes are compared by a digest of the record without its scrape time. A
    key's rows are ordered in hourly buckets, so a frequent product is spread
    over many tasks; a version is then one group of (key, version number).
    """
    session.checkpoint_root(spark)
    accepted, spec = REP._accepted_records(spark, tables_dir)
    pack = spec.pack
    compared = [N.record_leaf(pack, F.col("_rec"), n).alias(n) for n in compared_fields(pack)]
    scrapes = (accepted.filter(F.col("t").isNotNull()).groupBy("key", "t").agg(F.max_by("_rec", "msg_id").alias("_rec"))
               .withColumn("digest", F.sha2(F.to_json(F.struct(*compared)), 256)).checkpoint())
    hour = F.floor(F.col("t") / 3600)
    changed = with_previous(scrapes.select("key", "t", "digest"), "key", ["t"], hour, ["digest"]) \
        .select("key", "t", (~F.col("digest").eqNullSafe(F.col("prev_digest"))).cast("int").alias("version"))
    numbered = running_total(changed, "key", ["t"], hour, "version").join(scrapes, ["key", "t"])
    versions = numbered.groupBy("key", "version").agg(
        F.min("t").alias("first"), F.count(F.lit(1)).alias("n_scrapes"), F.min_by("_rec", "t").alias("_rec")).checkpoint()
    return versions, pack


def compared_fields(pack: RulePack) -> list[str]:
    """What makes two records differ: every leaf but the scrape time, in output order."""
    return [f.name for f in pack.output_fields if f.name != "FoundTime"]


def record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each listing's record with its period of validity."""
    versions, pack = record_versions(spark, tables_dir)
    following = versions.select("key", (F.col("version") - 1).alias("version"), F.col("first").alias("next"))
    return versions.join(following, ["key", "version"], "left").select(
        "key", F.col("version").cast("int").alias("version"), F.timestamp_seconds("first").alias("valid_from"),
        F.timestamp_seconds("next").alias("valid_to"), "n_scrapes", P.record_json(F.col("_rec"), pack).alias("record"))


def audit_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored listing against the version of its record that was valid when it was stored.

    ``status`` is ``unknown`` (the feed had nothing yet), ``match``, ``outdated``
    (an earlier version was stored) or ``wrong``. A version is compared where it
    meets the stored row, so that only the names of differing fields travel on.
    """
    versions, pack = record_versions(spark, tables_dir)
    stored = S.read_stored_displays(spark, tables_dir).select("key", "stored_at", "record")
    seen = versions.select(F.col("key").alias("of_key"), F.col("version").cast("int").alias("version"), "first", "_rec")
    both = stored.join(seen, (F.col("key") == F.col("of_key")) & (F.timestamp_seconds("first") <= F.col("stored_at")), "left")
    differs = [F.when(~N.record_leaf(pack, F.col("record"), n).eqNullSafe(N.record_leaf(pack, F.col("_rec"), n)), F.lit(n))
               for n in compared_fields(pack)]
    found = (both.select("key", "stored_at", "version", F.filter(F.array(*differs), lambda n: n.isNotNull()).alias("fields"))
             .groupBy("key", "stored_at").agg(F.max(F.struct("version", "fields")).alias("valid"),
                                              F.max(F.size("fields") == 0).alias("known")))
    status = (F.when(F.col("valid.version").isNull(), "unknown").when(F.size("valid.fields") == 0, "match")
              .when(F.col("known"), "outdated").otherwise("wrong"))
    return found.select("key", "stored_at", "valid.version", status.alias("status"),
                        F.when(status == "unknown", F.array().cast("array<string>")).otherwise(F.col("valid.fields")).alias("changed_fields"))


def compare_catalogues(feed: DataFrame, old: PipelineSpec, new: PipelineSpec) -> DataFrame:
    """Messages whose outcome or record differs between two catalogues over the same fields.

    Each message is cleaned twice in the same task, so nothing is joined or shuffled.
    """
    before = run_pipeline(feed, old, keep=("msg_id", "key_in")).select(
        "msg_id", F.col("key_in").alias("key"), F.col("raw").alias("value"), F.col("status").alias("old_status"),
        F.col("reason").alias("old_reason"), F.col("_rec").alias("old_record"))
    both = run_pipeline(before, new, keep=("msg_id", "old_status", "old_reason", "old_record"))

    def change(name: str) -> Column:
        was, now = N.record_leaf(old.pack, F.col("old_record"), name), N.record_leaf(new.pack, F.col("_rec"), name)
        return F.when(~was.eqNullSafe(now), F.struct(F.lit(name).alias("field"), was.alias("was"), now.alias("now")))

    changes = F.filter(F.array(*[change(f.name) for f in old.pack.output_fields]), lambda c: c.isNotNull())
    moved = ~F.col("old_status").eqNullSafe(F.col("status")) | ~F.col("old_reason").eqNullSafe(F.col("reason"))
    return (both.select("msg_id", "old_status", F.col("status").alias("new_status"), "old_reason",
                        F.col("reason").alias("new_reason"), moved.alias("moved"), changes.alias("changes"))
            .filter(F.col("moved") | (F.size("changes") > 0))
            .select("msg_id", "old_status", "new_status", "old_reason", "new_reason",
                    F.col("changes.field").alias("changed_fields"), F.col("changes.was").alias("old_values"),
                    F.col("changes.now").alias("new_values")))


def rule_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that the proposed catalogue would treat differently; no sink or store is touched."""
    old = D.display_spec(spark, tables_dir)
    new = PipelineSpec(C.load_rule_pack(S.read_proposed_rules(spark, tables_dir), S.read_display_fields(spark, tables_dir)))
    return compare_catalogues(S.read_listing_feed(spark, tables_dir).withColumn("key_in", F.col("key")), old, new)


def scraper_breakages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop, day and field: how many listings fill it, against the days before.

    A field is broken when its share falls below half of the usual one, on a
    day with enough listings to tell.
    """
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    cols, names = spec.pack.cols, spec.pack.rule_fields
    site = VAL.url_host(cols.norm("URL"))
    daily = (D.reaching_normalization(cleaned)
             .select(site.alias("site"), VAL.utc_date(F.col("ingest_ts")).alias("ingest_date"), *[cols.norm(n) for n in names])
             .filter(F.col("site") != "").groupBy("site", "ingest_date")
             .agg(F.count(F.lit(1)).alias("n"), F.array(*[
                 F.struct(F.lit(n).alias("field"), F.count(cols.norm(n)).alias("n_filled")) for n in names]).alias("fields")))
    before = (Window.partitionBy("site", "field").orderBy(F.unix_date("ingest_date")).rangeBetween(-USUAL_DAYS, -1))
    rates = daily.select("site", "ingest_date", "n", F.inline("fields")) \
        .withColumn("usual_rate", F.sum("n_filled").over(before) / F.sum("n").over(before))
    broken = (F.col("n") >= FEWEST_ROWS) & (F.col("n_filled") / F.col("n") < F.col("usual_rate") / 2)
    return rates.select("site", "ingest_date", "field", "n", "n_filled", "usual_rate",
                        F.coalesce(broken, F.lit(False)).alias("broken"))
