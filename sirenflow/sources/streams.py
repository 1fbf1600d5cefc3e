"""Broker and file-stream sources and sinks.

Production reads the incident topic from Kafka; the same jobs accept a
Parquet file stream with the landed-topic columns (topic_partition,
msg_offset, broker_time, value), which is what tests and replays use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_MESSAGES_PER_BATCH = 100


def kafka_incidents(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
                    max_per_batch: int = MAX_MESSAGES_PER_BATCH) -> DataFrame:
    """The incident topic as a stream in the landed layout, at most ``max_per_batch`` messages a batch."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting)
           .option("maxOffsetsPerTrigger", max_per_batch).load())
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                      F.col("timestamp").alias("broker_time"), "value")


def write_kafka(df: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) rows of one micro-batch to a topic."""
    df.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("topic", topic).save()
