"""Readers for the listing feed and the catalogue tables, with declared schemas.

Every reader takes the folder that holds the tables and never infers a schema
from the data: the feed's column types are part of the job's contract, and a
declared schema is also what a streaming file source needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING_FEED_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

DISPLAY_RULES_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("seq", T.IntegerType()),
])

DISPLAY_FIELDS_SCHEMA = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("grp", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("passthrough", T.BooleanType()),
    T.StructField("key_spec", T.BooleanType()),
    T.StructField("split", T.StringType()),
])

VALUE_REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("canonical", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

LISTING_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
])

_LEAF = T.StringType()
RECORD_SCHEMA = T.StructType(
    [T.StructField(n, _LEAF) for n in (
        "Category", "Brand", "ScreenSize", "Resolution", "ResponseTime", "RefreshRate",
        "PanelType", "AdaptiveSync", "FoundTime", "URL", "ModelNumber", "AspectRatio",
        "PixelPitch", "PixelDensity", "Brightness", "Curvature", "DisplayArea", "Price")]
    + [T.StructField("Ergonomics", T.StructType([T.StructField(n, _LEAF) for n in (
        "VesaMount", "RemovableStand", "HeightAdjustment", "PivotAdjustment",
        "SwivelAdjustment", "TiltAdjustment", "ForwardTilt", "BackwardTilt",
        "LeftSwivel", "RightSwivel")]))]
    + [T.StructField("Connectivity", T.StructType([T.StructField(n, _LEAF) for n in (
        "VGA", "DVI", "HDMI", "DisplayPort")]))]
)

STORED_DISPLAYS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("model_number", T.StringType()),
    T.StructField("found_time", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("record", RECORD_SCHEMA),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed in batch: one row per stored message, nothing altered."""
    return read_table(spark, tables_dir, "listing_feed", LISTING_FEED_SCHEMA)


def listing_feed_files(tables_dir: str) -> str:
    """The feed's files as a streaming source, whether the table is one file or a folder of files.

    A streaming source refuses the path of a single file but takes a pattern
    that matches it, hence the bracket.
    """
    return f"{tables_dir.rstrip('/')}/listing_feed.parque[t]"


def read_listing_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as an append-only stream of the parquet files that land in ``source`` (a folder or a pattern)."""
    reader = spark.readStream.schema(LISTING_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def read_display_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "display_rules", DISPLAY_RULES_SCHEMA)


def read_proposed_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole rule catalogue as it would be after a change."""
    return read_table(spark, tables_dir, "proposed_rules", DISPLAY_RULES_SCHEMA)


def read_listing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scraper's product identifier of a message, where it read one."""
    return read_table(spark, tables_dir, "listing_products", LISTING_PRODUCTS_SCHEMA)


def read_display_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "display_fields", DISPLAY_FIELDS_SCHEMA)


def read_value_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "value_reviews", VALUE_REVIEWS_SCHEMA)


def read_stored_displays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_displays", STORED_DISPLAYS_SCHEMA)
