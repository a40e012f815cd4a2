"""Records in topic form are cleaned and routed as the batch run does."""

from collections import Counter

from pyspark.sql import functions as F

from recordsmith.plans import delivery, display
from recordsmith.streaming.topics import clean_topic


def test_topic_records_match_the_batch_run(spark, small_tables):
    feed = display.read_listing_feed(spark, small_tables)
    records = feed.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    got = Counter(tuple(r) for r in clean_topic(records, display.display_spec(spark, small_tables), "good", "bad").collect())
    cleaned = display.clean_listings_batch(spark, small_tables)
    expected = Counter(("good", r["key"], r["value"]) for r in delivery.accepted_records(cleaned).collect())
    expected += Counter(("bad", r["key"], r["value"]) for r in delivery.rejected_records(cleaned).collect())
    assert got == expected
