"""Message-topic sinks and sources.

``kafka_writer`` and ``read_topic`` use Spark's Kafka format (the connector
must be on the class path). A folder topic (``folder_topic_stream``) keeps the
same ``value`` column in Parquet files for places without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def read_topic(spark: SparkSession, bootstrap: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """The topic's message values as strings; keys and metadata are dropped."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return message_values(raw)


def message_values(records: DataFrame) -> DataFrame:
    """The values of topic records as text. Bytes that are not UTF-8 become U+FFFD; tombstones stay null."""
    return records.select(F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def read_topic_records(spark: SparkSession, bootstrap: str, topic: str,
                       starting_offsets: str = "earliest") -> DataFrame:
    """Topic records with their position and append time, as the start-up jobs expect."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"),
                      F.col("timestamp").alias("arrival_ts"))


def kafka_writer(values: DataFrame, bootstrap: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Publish the ``value`` column to a topic, with no key (at-least-once)."""
    return (values.select("value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def folder_topic_stream(values: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Publish the ``value`` column into a folder of Parquet files (exactly-once file sink)."""
    return (values.select("value").writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
