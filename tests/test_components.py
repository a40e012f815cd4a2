"""Connected components, also of long chains, and dates that do not follow the session's time zone."""

import random
from datetime import date

from pyspark.sql import functions as F

from recordsmith.functions import values
from recordsmith.operators.components import connected_components


def test_chain_and_random_links(spark):
    rng = random.Random(1)
    chain = list(range(60))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(100, 101), (101, 100), (102, 102), (200, 201), (201, 202), (202, 200), (None, 5)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}
    assert got == {i: 0 for i in chain} | {100: 100, 101: 100, 200: 200, 201: 200, 202: 200}
    assert connected_components(df.limit(0), "a", "b").count() == 0


def test_utc_date_in_any_time_zone(spark):
    df = spark.range(1).select(F.timestamp_micros(F.lit(1_788_220_799_999_999)).alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Lima"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(values.utc_date(F.col("t"))).first()[0] == date(2026, 8, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
