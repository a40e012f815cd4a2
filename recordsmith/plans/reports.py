"""Feed-quality reports, key-level history and catalogue maintenance over cleaned listings.

All reports aggregate the one-pass cleaning result. Grouping is by small
domains (outcome, field, day) or by product key with partial (map-side)
aggregation, so one frequent product does not end up in a single task; per-key
orderings use the bucketed operators of :mod:`recordsmith.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import rules as R
from recordsmith.functions import values as VAL
from recordsmith.functions.json import trim_control
from recordsmith.operators import normalize as N
from recordsmith.operators import parse as P
from recordsmith.operators import route as RT
from recordsmith.operators.sequence import top_k_per_group, with_previous
from recordsmith.plans import display as D
from recordsmith.sources import tables as S


FACETS = ("Brand", "Resolution", "PanelType", "AdaptiveSync")


def _accepted(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("status") == RT.ACCEPTED)


def _with_total(df: DataFrame, total: DataFrame, name: str) -> DataFrame:
    """Attach a one-row total to every row by an equi-join on a constant (broadcast, one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one").drop("_one")


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per outcome with their share of all messages."""
    cleaned, _ = D.cleaned_feed(spark, tables_dir, fields=())
    counts = cleaned.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return (_with_total(counts, total, "_total")
            .select("status", "reason", "n", (F.col("n") / F.col("_total")).alias("share")))


def field_fill_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each output leaf has a value among accepted records."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    pack = spec.pack
    fields = pack.output_fields
    sums = _accepted(cleaned).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(pack.cols.norm(f.name)).alias(f"_f{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(f.name).alias("field"), F.lit(f.group).cast("string").alias("grp"),
                                 F.col(f"_f{i}").alias("n_filled")) for i, f in enumerate(fields)])
    long = sums.select("_n", F.inline(entries))
    rate = F.when(F.col("_n") > 0, F.col("n_filled") / F.col("_n")).otherwise(F.lit(0.0))
    return long.select("field", "grp", "n_filled", rate.alias("fill_rate"))


def _resolved_long(spark: SparkSession, tables_dir: str, names=None) -> tuple[DataFrame, object]:
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    pack = spec.pack
    chosen = [n for n in pack.rule_fields if names is None or n in names]
    return N.field_values_long(D.reaching_normalization(cleaned), pack, chosen, ["msg_id", "key"]), spec


def unresolved_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts no rule resolves, per field, with occurrences and distinct keys."""
    long, _ = _resolved_long(spark, tables_dir)
    return (long.filter(F.col("resolved").isNull())
            .groupBy("field", "raw")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("n_keys")))


def rule_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each catalogue rule decides a value or assigns an expanded piece."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    pack = spec.pack
    cols = pack.cols
    reached = D.reaching_normalization(cleaned)
    deciders = []
    for n in pack.rule_fields:
        text = cols.expanded(n)
        ext = R.deciding_extract_rule(text, [(r.rule_id, r.seq, r.pattern, r.n_groups) for r in pack.extract.get(n, ())])
        lab = R.winning_label_rule(text, [(r.rule_id, r.seq, r.label, r.pattern) for r in pack.labels.get(n, ())])
        deciders.append(F.coalesce(ext, lab))
    # every (piece, field) assignment made by an expand rule, overwritten or not
    assigns = []
    for comp in pack.composites:
        parts = R.pieces(F.when(cols.type(comp.name) == "string", cols.raw(comp.name)), comp.split)
        for target in N.expansion_targets(pack, comp.name):
            for rule in pack.expand.get(target, ()):
                if rule.source != comp.name:
                    continue
                hits = F.size(F.filter(parts, _occurs(rule.pattern)))
                assigns.append(F.struct(F.lit(rule.rule_id).cast("long").alias("rule_id"), hits.cast("long").alias("hits")))
    decided = [F.struct(d.cast("long").alias("rule_id"), F.lit(1).cast("long").alias("hits")) for d in deciders]
    totals = (reached.select(F.inline(F.array(*(decided + assigns))))
              .filter(F.col("rule_id").isNotNull())
              .groupBy("rule_id").agg(F.sum("hits").alias("hits")))
    rules = S.read_display_rules(spark, tables_dir).select("rule_id", "field", "kind")
    return (rules.join(totals, "rule_id", "left")
            .select("rule_id", "field", "kind", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")))


def _occurs(pattern: str):
    return lambda x: x.rlike(R.anywhere(pattern))


def raw_key_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON types each raw key arrives with, with empty and blank string counts."""
    members = D.parse_records(spark, tables_dir)
    is_string = F.col("json_type") == "string"
    return (members.groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(is_string & (F.col("text") == ""), 1)).alias("n_empty"),
                 F.count(F.when(is_string & (trim_control(F.col("text")) == ""), 1)).alias("n_blank")))


def unknown_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keys the field catalogue does not know: schema drift, with first and last sighting."""
    D.session.prepare(spark)
    members = P.parse_records(S.read_listing_feed(spark, tables_dir), keep=("msg_id", "ingest_ts"))
    known = S.read_display_fields(spark, tables_dir).select("field")
    unknown = members.join(F.broadcast(known), "field", "left_anti")
    return (unknown.groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("json_type").isin("array", "object"), 1)).alias("n_non_scalar"),
                 F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen")))


# --- key-level history -------------------------------------------------------

def _accepted_records(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, object]:
    """Accepted rows with a key, their scrape time and the record struct."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    cols = spec.pack.cols
    acc = (_accepted(cleaned).filter(F.col("key").isNotNull())
           .withColumn("found_time", cols.norm("FoundTime"))
           .withColumn("t", VAL.scrape_seconds(cols.norm("FoundTime"))))
    return acc, spec


def latest_records(acc: DataFrame) -> DataFrame:
    """The most recently scraped accepted record per key (unknown time ranks lowest, ties to the greatest msg_id)."""
    rank = F.struct(F.col("t").isNotNull().alias("known"), F.col("t"), F.col("msg_id"))
    chosen = F.struct("msg_id", "found_time", "t", F.col("_rec").alias("rec"))
    return (acc.groupBy("key")
            .agg(F.max_by(chosen, rank).alias("_c"), F.count(F.lit(1)).alias("n_records"))
            .select("key", "_c.msg_id", "_c.found_time", "_c.t", "n_records", F.col("_c.rec").alias("_rec")))


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only the most recently scraped accepted record of each key."""
    acc, spec = _accepted_records(spark, tables_dir)
    latest = latest_records(acc)
    return latest.select("key", "msg_id", "found_time", "n_records",
                         P.record_json(F.col("_rec"), spec.pack).alias("record"))


def url_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL bases reached by several keys because their URL is spelled in variants."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    url = spec.pack.cols.norm("URL")
    acc = _accepted(cleaned).filter(url.isNotNull()).withColumn("url_base", VAL.url_base(url))
    return (acc.groupBy("url_base")
            .agg(F.count_distinct("key").alias("n_keys"), F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_set("key")).alias("keys"))
            .filter(F.col("n_keys") >= 2))


def key_spec_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose accepted records disagree on a key spec."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    pack = spec.pack
    acc = _accepted(cleaned).filter(F.col("key").isNotNull())
    entries = F.array(*[F.struct(F.lit(n).alias("field"), pack.cols.norm(n).alias("value")) for n in pack.key_specs])
    long = acc.select("key", F.inline(entries)).filter(F.col("value").isNotNull())
    return (long.groupBy("key", "field")
            .agg(F.sort_array(F.collect_set("value")).alias("spec_values"), F.count(F.lit(1)).alias("n_records"))
            .filter(F.size("spec_values") >= 2))


def _hour_bucket(t: F.Column) -> F.Column:
    return F.floor(t / F.lit(3600)).cast("long")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes of each key in scrape-time order (redeliveries count once)."""
    acc, spec = _accepted_records(spark, tables_dir)
    rows = (acc.filter(F.col("t").isNotNull())
            .select("key", "msg_id", "t", spec.pack.cols.norm("Price").alias("price"))
            .dropDuplicates(["msg_id"]))
    with_prev = with_previous(rows, "key", ["t", "msg_id"], _hour_bucket(F.col("t")), ["price", "msg_id"])
    changed = with_prev.filter(F.col("prev_msg_id").isNotNull() & ~F.col("price").eqNullSafe(F.col("prev_price")))
    return changed.select("key", "msg_id", F.timestamp_seconds("t").alias("scraped_at"),
                          F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"))


def scrape_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each key is scraped again: distinct scrape times and the median gap."""
    acc, _ = _accepted_records(spark, tables_dir)
    times = acc.filter(F.col("t").isNotNull()).select("key", "t").distinct()
    gaps = with_previous(times, "key", ["t"], _hour_bucket(F.col("t")), ["t"])
    per_key = (gaps.groupBy("key")
               .agg(F.count(F.lit(1)).alias("n_scrapes"), F.min("t").alias("_first"), F.max("t").alias("_last"),
                    F.percentile((F.col("t") - F.col("prev_t")).cast("double"), F.lit(0.5)).alias("median_gap_s")))
    return (per_key.filter(F.col("n_scrapes") >= 2)
            .select("key", "n_scrapes", F.timestamp_seconds("_first").alias("first_scrape"),
                    F.timestamp_seconds("_last").alias("last_scrape"), "median_gap_s"))


def spec_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records per canonical value of the facet fields (null is its own value)."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir, fields=FACETS)
    cols = spec.pack.cols
    facets = [n for n in FACETS if n in spec.pack.by_name]
    entries = F.array(*[F.struct(F.lit(n).alias("field"), cols.norm(n).alias("value")) for n in facets])
    long = _accepted(cleaned).select("key", F.inline(entries))
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("n_keys"))


def top_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent product keys (any outcome), with accepted counts and share of rows."""
    cleaned, _ = D.cleaned_feed(spark, tables_dir, fields=())
    session.checkpoint_root(spark)
    keyed = cleaned.filter(F.col("key").isNotNull())
    per_key = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count(F.when(F.col("status") == RT.ACCEPTED, 1)).alias("n_accepted"))
    per_key = per_key.checkpoint()  # read twice below; the feed is cleaned once
    top = per_key.orderBy(F.col("n_rows").desc(), F.col("key").asc()).limit(k)
    total = per_key.agg(F.sum("n_rows").alias("_total"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("key").asc())))
    return (_with_total(ranked, total, "_total")
            .select("key", F.col("rank").cast("int"), "n_rows", "n_accepted",
                    (F.col("n_rows") / F.col("_total")).alias("share")))


def numeric_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed numeric specs of accepted records."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir)
    cols = spec.pack.cols
    res = cols.norm("Resolution")
    wh = r"\A([0-9]+)x([0-9]+)\z"
    is_pair = res.rlike(wh)
    return _accepted(cleaned).select(
        "msg_id", "key",
        VAL.plain_number(cols.norm("ScreenSize")).alias("screen_size_in"),
        VAL.plain_number(cols.norm("ResponseTime")).alias("response_ms"),
        VAL.plain_number(cols.norm("RefreshRate")).alias("refresh_hz"),
        F.when(is_pair, F.regexp_extract(res, wh, 1).cast("int")).alias("width"),
        F.when(is_pair, F.regexp_extract(res, wh, 2).cast("int")).alias("height"),
        VAL.plain_number(cols.norm("Brightness")).alias("brightness"),
        VAL.plain_number(cols.norm("PixelDensity")).alias("pixel_density"),
        VAL.plain_number(cols.norm("DisplayArea")).alias("display_area_pct"),
        F.timestamp_seconds(VAL.scrape_seconds(cols.norm("FoundTime"))).alias("found_at"))


def brand_model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical brand and model pairs with keys, rows and first and last sighting."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir, fields=("Brand", "ModelNumber"))
    cols = spec.pack.cols
    acc = (_accepted(cleaned)
           .select("key", "ingest_ts", cols.norm("Brand").alias("brand"), VAL.model_key(cols.norm("ModelNumber")).alias("model"))
           .filter(F.col("brand").isNotNull() & F.col("model").isNotNull()))
    return (acc.groupBy("brand", "model")
            .agg(F.count_distinct("key").alias("n_keys"), F.count(F.lit(1)).alias("n_rows"),
                 F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen")))


def ingest_lag_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC ingest day: how far scrape time lags ingest time."""
    cleaned, spec = D.cleaned_feed(spark, tables_dir, fields=("FoundTime",))
    t = VAL.scrape_seconds(spec.pack.cols.norm("FoundTime"))
    rows = (D.reaching_normalization(cleaned)
            .select(VAL.utc_date(F.col("ingest_ts")).alias("ingest_date"),
                    (VAL.epoch_seconds_floor(F.col("ingest_ts")) - t).alias("lag")))
    # ingest_ts minus t, rounded down: t is whole seconds, so flooring ingest_ts first is exact
    return (rows.groupBy("ingest_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("lag").isNull(), 1)).alias("n_unknown"),
                 F.count(F.when(F.col("lag") > 3600, 1)).alias("n_late"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("n_future"),
                 F.max("lag").alias("max_lag_s")))


def distinct_keys_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct product keys per UTC ingest day, estimated with HyperLogLog++ in one pass."""
    cleaned, _ = D.cleaned_feed(spark, tables_dir, fields=())
    return (cleaned.filter(F.col("key").isNotNull())
            .groupBy(VAL.utc_date(F.col("ingest_ts")).alias("ingest_date"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("key", rsd=0.01).cast("double").alias("approx_keys")))


def unresolved_heavy_hitters_approx(spark: SparkSession, tables_dir: str, k: int = 10,
                                    tracked: int = 20_000) -> DataFrame:
    """The k most frequent unresolved raw texts per field, in one pass with bounded memory.

    Each task keeps a frequency summary of at most ``tracked`` texts per field,
    and only summaries are shuffled and merged. A count may be too high by at most
    a thousandth of the field's rows; it is exact for fields with fewer texts.
    """
    long, _ = _resolved_long(spark, tables_dir)
    summary = F.call_function("approx_top_k", F.col("raw"), F.lit(min(tracked, 100 * k)), F.lit(tracked))
    found = (long.filter(F.col("resolved").isNull()).groupBy("field").agg(summary.alias("top"))
             .select("field", F.inline("top").alias("raw", "est_n")))
    order = Window.partitionBy("field").orderBy(F.col("est_n").desc(), F.col("raw"))
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).drop("place")


def spec_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of numeric specs (rank error well under 1% of n)."""
    specs = numeric_specs(spark, tables_dir)
    names = ["screen_size_in", "response_ms", "refresh_hz", "brightness", "pixel_density", "display_area_pct"]
    qs = [0.01, 0.25, 0.5, 0.75, 0.99]
    long = specs.select(F.inline(F.array(*[F.struct(F.lit(n).alias("spec"), F.col(n).alias("v")) for n in names])))
    agg = (long.filter(F.col("v").isNotNull()).groupBy("spec")
           .agg(F.percentile_approx("v", qs, 10000).alias("_vals"), F.count(F.lit(1)).alias("n")))
    quantiles = F.array(*[F.lit(q).cast("double") for q in qs])
    pairs = F.transform(F.col("_vals"), lambda v, i: F.struct(F.element_at(quantiles, i + 1).alias("q"), v.alias("value")))
    return agg.select("spec", "n", F.inline(pairs)).select("spec", "q", "value", "n")


def sample_rejects_per_reason(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """A small repeatable sample of rejected messages per reason (by a hash of msg_id)."""
    cleaned, _ = D.cleaned_feed(spark, tables_dir, fields=())
    rejected = (cleaned.filter(F.col("status") == RT.REJECTED)
                .select("reason", "msg_id", "raw").dropDuplicates(["msg_id"]))
    order = [F.xxhash64("msg_id").asc(), F.col("msg_id").asc()]
    return top_k_per_group(rejected, ["reason"], order, k).select("reason", "msg_id", "raw")
