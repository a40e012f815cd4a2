"""Products across shops: one product is a canonical brand with a model number, listed under many keys.

Each key is first reduced to its most recent record, so a page that is scraped
often counts once; only the few fields a job asks for travel with the key.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import values as VAL
from recordsmith.functions.json import trim_control
from recordsmith.operators import parse as P
from recordsmith.operators import route as RT
from recordsmith.operators.catalog import RulePack
from recordsmith.operators.columns import NORMALIZED
from recordsmith.operators.combinations import combination_counts
from recordsmith.operators.normalize import record_struct
from recordsmith.operators.validate import has_key_specs
from recordsmith.plans import display as D
from recordsmith.plans.delivery import accepted_records, rejected_records
from recordsmith.plans.pipeline import run_pipeline
from recordsmith.plans.store import product_clusters
from recordsmith.sources import tables as S

PRICE = r"\A([^0-9]*)([0-9](?:[0-9.,]*[0-9])?)([^0-9]*)\z"
GROUPING_SIGN = r"[.,](?=[0-9]*[.,]|[0-9]{3,}\z)"


def latest_values(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """``key, brand, model`` and some fields of each key's most recent accepted record.

    Without ``fields``, these are all fields that have rules, other than the
    brand. Also returns their names, in output order.
    """
    spec = D.display_spec(spark, tables_dir)
    cols = spec.pack.cols
    if fields is None:
        fields = spec_fields(spec.pack)
    cleaned = run_pipeline(S.read_listing_feed(spark, tables_dir), spec, keep=("msg_id",),
                           fields=("Brand", "ModelNumber", "FoundTime", *fields))
    scraped = VAL.scrape_seconds(cols.norm("FoundTime"))
    chosen = F.struct(cols.norm("Brand").alias("brand"), VAL.model_key(cols.norm("ModelNumber")).alias("model"),
                      *[cols.norm(n).alias(n) for n in fields])
    latest = (cleaned.filter((F.col("status") == RT.ACCEPTED) & F.col("key").isNotNull())
              .groupBy("key").agg(F.max_by(chosen, F.struct(scraped.isNotNull(), scraped, "msg_id")).alias("latest"))
              .select("key", "latest.*"))
    return latest, fields


def spec_fields(pack: RulePack) -> list[str]:
    """The fields that describe a product beyond its brand, in output order."""
    return [f.name for f in pack.output_fields if f.name in pack.rule_fields and f.name != "Brand"]


def latest_listings(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """As :func:`latest_values`, for keys whose record names a product by brand and model."""
    latest, fields = latest_values(spark, tables_dir, fields)
    return latest.filter(F.col("brand").isNotNull() & F.col("model").isNotNull()), fields


def price_amount(price: Column) -> Column:
    """The number in a price text. The last sign is the decimal one if one or two digits follow it."""
    digits = F.regexp_replace(F.regexp_extract(price, PRICE, 2), GROUPING_SIGN, "")
    return F.when(price.rlike(PRICE), F.translate(digits, ",", ".").cast("double"))


def price_currency(price: Column) -> Column:
    """What stands around the number in a price text; possibly empty."""
    return trim_control(F.concat(F.regexp_extract(price, PRICE, 1), F.regexp_extract(price, PRICE, 3)))


def cheapest_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest current listing of each product in each currency; prices are never converted."""
    listings, _ = latest_listings(spark, tables_dir, ["Price", "URL"])
    offers = listings.select("brand", "model", price_currency(F.col("Price")).alias("currency"),
                             price_amount(F.col("Price")).alias("price"), "key", F.col("URL").alias("url"))
    return (offers.filter(F.col("price").isNotNull()).groupBy("brand", "model", "currency")
            .agg(F.count(F.lit(1)).alias("n_offers"), F.min(F.struct("price", "key", "url")).alias("best"))
            .select("brand", "model", "currency", "n_offers", "best.*"))


def merged_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``brand, model, n_keys, specs, disputed``: one record for each product by a vote of its keys on every field.

    ``specs`` maps fields to values, in output order; ``disputed`` names the fields with several values.
    """
    listings, names = latest_listings(spark, tables_dir)
    votes = [vote for i, n in enumerate(names) for vote in (
        F.mode(n, deterministic=True).alias(f"_value{i}"), (F.min(n) != F.max(n)).alias(f"_disputed{i}"))]
    merged = listings.groupBy("brand", "model").agg(F.count(F.lit(1)).alias("n_keys"), *votes)
    chosen = F.filter(F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"_value{i}").alias("value")) for i, n in enumerate(names)]),
                      lambda f: f["value"].isNotNull())
    disputed = F.filter(F.array(*[F.when(F.col(f"_disputed{i}"), F.lit(n)) for i, n in enumerate(names)]), lambda n: n.isNotNull())
    return merged.select("brand", "model", "n_keys", F.map_from_entries(chosen).alias("specs"), disputed.alias("disputed"))


def merge_product_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One spec record for each product, as JSON, and the fields its listings dispute."""
    return merged_products(spark, tables_dir).withColumn("specs", F.to_json("specs"))


def match_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the keys of one product across shops: ``key, group_id`` (its smallest key) and ``group_size``.

    Keys whose URLs show the same page belong together. A page's keys vote on its
    brand, model and key specs, which outvotes single wrong or missing values;
    pages with the same model are one product unless their brands differ or most
    of the specs that both know. A page without a model stands alone.
    """
    session.checkpoint_root(spark)
    specs = D.KEY_SPECS
    latest, _ = latest_values(spark, tables_dir, ["URL", *specs])
    keyed = latest.withColumn("page", F.coalesce(VAL.page_address(F.col("URL")), "key")).drop("URL").checkpoint()
    vote = lambda names: [F.mode(n, deterministic=True).alias(n) for n in names]
    pages = keyed.groupBy("page").agg(F.min("key").alias("first_key"), F.count(F.lit(1)).alias("n"),
                                      *vote(["brand", "model", *specs]))
    usual = (pages.filter(F.col("model").isNotNull()).groupBy("model").agg(*vote(["brand", *specs]))
             .select(F.col("model").alias("of_model"), *[F.col(n).alias(f"usual_{n}") for n in ("brand", *specs)]))
    count = lambda test: reduce(lambda a, b: a + b, [F.coalesce(test(F.col(n), F.col(f"usual_{n}")).cast("int"), F.lit(0)) for n in specs])
    strange = 2 * count(lambda a, b: a != b) > count(lambda a, b: a.isNotNull() & b.isNotNull())
    other_brand = F.when(F.col("brand") != F.col("usual_brand"), F.col("brand"))
    product = F.when(F.col("model").isNull() | strange, F.concat(F.lit("page "), "page")) \
        .otherwise(F.concat_ws("\n", F.concat(F.lit("model "), "model"), other_brand))
    placed = pages.join(usual, F.col("model") == F.col("of_model"), "left").select("page", "first_key", "n", product.alias("product"))
    groups = placed.groupBy("product").agg(F.min("first_key").alias("group_id"), F.sum("n").alias("group_size"))
    named = placed.join(groups, "product").select("page", "group_id", "group_size")
    return keyed.select("key", "page").join(named, "page").select("key", "group_id", "group_size")


def rescue_thin_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give listings rejected for too few specs those that other listings of their product agree on.

    Recovered listings are written as accepted records, the others stay dead
    letters. Returns the outcome and the filled fields of each.
    """
    cleaned, spec = D.cleaned_feed(spark, tables_dir, keep=("msg_id",))
    pack, cols = spec.pack, spec.pack.cols
    names = [n for n in spec_fields(pack) if n not in pack.passthrough]
    known = merged_products(spark, tables_dir).select(F.col("brand").alias("of_brand"), F.col("model").alias("of_model"), "specs")
    thin = cleaned.filter(F.col("reason") == RT.TOO_FEW_SPECS).withColumn("model", VAL.model_key(cols.norm("ModelNumber")))
    both = thin.join(known, (cols.norm("Brand") == F.col("of_brand")) & (F.col("model") == F.col("of_model")), "left")
    new = [F.when(cols.norm(n).isNull() & F.col("specs")[n].isNotNull(), F.struct(F.lit(n).alias("field"), F.col("specs")[n].alias("value")))
           for n in names]
    given = both.withColumn("new", F.filter(F.array(*new), lambda f: f.isNotNull()))
    full = given.withColumns({cols.name(NORMALIZED, n): F.coalesce(cols.norm(n), F.col("specs")[n]) for n in names})
    reason = F.when(~has_key_specs(pack), F.lit(RT.TOO_FEW_SPECS))
    folder = session.job_folder(spark, "rescued")
    (full.select("msg_id", "key", RT.status_of(reason).alias("status"), reason.alias("reason"), "raw",
                 P.record_json(record_struct(pack), pack).alias("record"), "new").write.parquet(f"{folder}/all"))
    rescued = spark.read.parquet(f"{folder}/all")
    accepted_records(rescued).write.parquet(f"{folder}/accepted")
    rejected_records(rescued).write.parquet(f"{folder}/rejected")
    return rescued.select("msg_id", "key", "status", F.col("new.field").alias("filled"), F.col("new.value").alias("filled_values"))


def spec_implications(spark: SparkSession, tables_dir: str, least: int = 20, least_share: float = 0.01,
                      certainty: float = 0.95) -> DataFrame:
    """Spec values that follow from none, one or two others: ``given, field, value, n, n_hold, share``.

    A rule holds for at least ``least`` products and ``least_share`` of all, so
    all its items are as frequent; rarer values only count as exceptions. That
    keeps the counted combinations few, however many products there are. Rules
    that say no more than one with fewer given items are left out.
    """
    session.checkpoint_root(spark)
    names = spec_fields(D.display_spec(spark, tables_dir).pack)
    products = merged_products(spark, tables_dir).select("specs").checkpoint()
    enough = max(least, least_share * products.count())
    # Few values are frequent: at most 1 / least_share of each field.
    frequent = (products.select(F.explode("specs").alias("field", "value")).groupBy("field", "value").count()
                .filter(F.col("count") >= enough).orderBy("value").collect())
    values = {n: [r["value"] for r in frequent if r["field"] == n] for n in names}
    width = len(names)
    wide = products.select(*[F.col("specs")[n].alias(n) for n in names]).coalesce(spark.sparkContext.defaultParallelism)
    known = lambda i: i >= 2 * width
    cases = (combination_counts(wide, values).select("items", F.explode("items").alias("item"), F.col("n").alias("n_hold"))
             .select(F.array_remove("items", F.col("item")).alias("given"), "item", "n_hold")
             .filter(F.forall("given", known)))
    whole = F.sum("n_hold").over(Window.partitionBy("given", F.col("item") % width))
    texts = F.from_json(F.lit(json.dumps({(i + 2) * width + c: [n, v] for c, n in enumerate(names) for i, v in enumerate(values[n])})),
                        "map<string, array<string>>")
    named = lambda i: F.element_at(texts, i.cast("string"))
    strong = (cases.withColumn("n", whole).withColumn("share", F.col("n_hold") / F.col("n"))
              .filter(known(F.col("item")) & (F.col("n_hold") >= enough) & (F.col("share") >= certainty))
              .select(F.transform("given", lambda g: F.array_join(named(g), "=")).alias("given"), named(F.col("item"))[0].alias("field"),
                      named(F.col("item"))[1].alias("value"), "n", "n_hold", "share").checkpoint())
    # A longer rule is redundant if a strong one is left when some of its given items are dropped.
    fewer = F.when(F.size("given") == 2, F.concat(F.array(F.slice("given", 1, 0)), F.transform("given", lambda g: F.array(g)))) \
        .when(F.size("given") == 1, F.array(F.slice("given", 1, 0))).otherwise(F.slice(F.array("given"), 1, 0))
    redundant = (strong.select("given", "field", "value", F.explode(fewer).alias("part"))
                 .join(strong.select(F.col("given").alias("part"), "field", "value"), ["part", "field", "value"])
                 .select("given", "field", "value"))
    return strong.join(redundant, ["given", "field", "value"], "left_anti").select("given", "field", "value", "n", "n_hold", "share")


def _pairs(n: Column) -> Column:
    return F.shiftright(n * (n - 1), 1)


def cluster_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of :func:`product_clusters`; see :func:`pair_accuracy`."""
    return pair_accuracy(spark, tables_dir, product_clusters(spark, tables_dir))


def match_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of :func:`match_products`; see :func:`pair_accuracy`."""
    return pair_accuracy(spark, tables_dir, match_products(spark, tables_dir).withColumnRenamed("group_id", "cluster_id"))


def pair_accuracy(spark: SparkSession, tables_dir: str, clusters: DataFrame) -> DataFrame:
    """How well ``clusters`` (``key, cluster_id``) groups pairs of keys whose product the scraper identified.

    Pairs are counted from group sizes and never listed. Keys seen with several
    products are not judged.
    """
    cleaned, _ = D.cleaned_feed(spark, tables_dir, keep=("msg_id",), fields=())
    known = (cleaned.filter((F.col("status") == RT.ACCEPTED) & F.col("key").isNotNull()).select("key", "msg_id")
             .join(S.read_listing_products(spark, tables_dir), "msg_id")
             .groupBy("key").agg(F.min("product_id").alias("product_id"), F.max("product_id").alias("last"))
             .filter(F.col("product_id") == F.col("last")).drop("last"))
    cells = (known.join(clusters, "key")
             .groupBy("product_id", "cluster_id").agg(F.count(F.lit(1)).alias("n")))
    nothing = lambda kind: F.lit(None).cast(kind)
    groups = cells.select("n", F.inline(F.array(
        F.struct(F.lit("product").alias("same"), F.col("product_id").alias("product"), nothing("string").alias("cluster")),
        F.struct(F.lit("cluster").alias("same"), nothing("bigint").alias("product"), F.col("cluster_id").alias("cluster")),
        F.struct(F.lit("both").alias("same"), F.col("product_id").alias("product"), F.col("cluster_id").alias("cluster")))))
    sizes = groups.groupBy("same", "product", "cluster").agg(F.sum("n").alias("n"))
    total = lambda same, value: F.coalesce(F.sum(F.when(F.col("same") == same, value)), F.lit(0))
    return (sizes.agg(total("both", F.col("n")).alias("n_keys"), total("product", _pairs(F.col("n"))).alias("product_pairs"),
                      total("cluster", _pairs(F.col("n"))).alias("cluster_pairs"),
                      total("both", _pairs(F.col("n"))).alias("correct_pairs"))
            .withColumn("precision", F.try_divide("correct_pairs", "cluster_pairs"))
            .withColumn("recall", F.try_divide("correct_pairs", "product_pairs")))
