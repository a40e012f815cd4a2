"""Prices of a product across shops over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith import session
from recordsmith.functions import values as VAL
from recordsmith.operators import route as RT
from recordsmith.operators.intervals import lowest_holding
from recordsmith.operators.sequence import with_previous
from recordsmith.plans import display as D
from recordsmith.plans.products import price_amount, price_currency


def offer_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``product, price, start, end``: how long each listing offered a product at a price.

    ``product`` is brand, model and currency. A scrape tells what a listing
    offers until the next one; scrapes that change nothing only prolong a
    period, so what is left grows with the price changes. A listing whose
    brand, model or price cannot be read offers nothing meanwhile.
    """
    session.checkpoint_root(spark)
    cleaned, spec = D.cleaned_feed(spark, tables_dir, keep=("msg_id",), fields=("Brand", "ModelNumber", "FoundTime", "Price"))
    norm = spec.pack.cols.norm
    product = F.struct(norm("Brand").alias("brand"), VAL.model_key(norm("ModelNumber")).alias("model"),
                       price_currency(norm("Price")).alias("currency"))
    price = price_amount(norm("Price"))
    offer = F.when(product["brand"].isNotNull() & product["model"].isNotNull() & price.isNotNull(),
                   F.struct(product.alias("product"), price.alias("price")))
    scrapes = (cleaned.filter((F.col("status") == RT.ACCEPTED) & F.col("key").isNotNull())
               .select("key", "msg_id", VAL.scrape_seconds(norm("FoundTime")).alias("t"), F.struct(offer.alias("offer")).alias("seen"))
               .filter(F.col("t").isNotNull())
               .groupBy("key", "t").agg(F.max_by("seen", "msg_id")["offer"].alias("offer")).checkpoint())
    hour = F.floor(F.col("t") / 3600)
    changes = (with_previous(scrapes, "key", ["t"], hour, ["offer"])
               .filter(~F.col("offer").eqNullSafe(F.col("prev_offer")))
               .select("key", "offer", "t", (-F.col("t")).alias("back")).checkpoint())
    # Read backwards, the previous change is the one that ends the period.
    return (with_previous(changes, "key", ["back"], F.floor(F.col("back") / 3600), ["t"])
            .filter(F.col("offer").isNotNull()).select("offer.*", F.col("t").alias("start"), F.col("prev_t").alias("end")))


def best_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's lowest price across shops, per currency, with the number of offers from then on.

    ``price`` is null from when the last offer ends until the next one begins.
    """
    best = lowest_holding(offer_periods(spark, tables_dir).checkpoint(), "product", "price").checkpoint()
    changes = with_previous(best, "product", ["t"], F.floor(F.col("t") / 3600), ["lowest"])
    return (changes.filter(~F.col("lowest").eqNullSafe(F.col("prev_lowest")))
            .select("product.*", F.timestamp_seconds("t").alias("changed_at"), F.col("lowest").alias("price"),
                    F.col("n_holding").alias("n_offers")))
