"""The cleaning between message topics: raw records in, accepted and rejected records out to their own topics.

Reading and writing topics needs Spark's Kafka connector on the classpath;
``clean_topic`` itself works on any DataFrame in topic form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordsmith.operators import route as RT
from recordsmith.plans.pipeline import PipelineSpec, finish, run_pipeline


def clean_topic(records: DataFrame, spec: PipelineSpec, accepted_topic: str, rejected_topic: str) -> DataFrame:
    """Clean topic records (binary ``key`` and ``value``) into ``topic, key, value``, one for each input record.

    Accepted records carry the derived key and the cleaned JSON text, rejected
    ones their raw value.
    """
    messages = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    cleaned = finish(run_pipeline(messages, spec, keep=()), spec, keep=())
    accepted = F.col("status") == RT.ACCEPTED
    return cleaned.select(F.when(accepted, accepted_topic).otherwise(rejected_topic).alias("topic"), "key",
                          F.when(accepted, F.col("record")).otherwise(F.col("raw")).alias("value"))


def start_topic_cleaning(spark: SparkSession, servers: str, source_topic: str, accepted_topic: str, rejected_topic: str,
                         checkpoint_dir: str, spec: PipelineSpec) -> StreamingQuery:
    """Clean a topic continuously, from its first record on; progress is kept in the checkpoint."""
    records = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
               .option("subscribe", source_topic).option("startingOffsets", "earliest").load())
    return (clean_topic(records, spec, accepted_topic, rejected_topic).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint_dir).start())
