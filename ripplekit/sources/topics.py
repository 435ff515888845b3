"""Topic records: publish and consume records shaped like a message topic.

A record has ``topic, partition, offset, ts, key, value`` (the schema of
Spark's Kafka source). With broker addresses the Kafka connector is used;
without them a topic is a folder of Parquet record files, which keeps the
same record logic testable where no broker runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def publish(df: DataFrame, topic: str, target: str | None = None, servers: str | None = None,
            mode: str = "append") -> None:
    """Publish ``df`` (``key``, ``value`` text columns, plus any metadata
    columns) to ``topic``: on Kafka when ``servers`` is given, else appended
    to the record folder ``target``."""
    if servers:
        (
            df.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )
        return
    if target is None:
        raise ValueError("publish needs either servers or a target folder")
    df.withColumn("topic", F.lit(topic)).write.mode(mode).parquet(target)


def read_topic(spark: SparkSession, target: str) -> DataFrame:
    """Read a record folder written by :func:`publish`."""
    return spark.read.parquet(target)


def start_offsets_at(records: DataFrame, start_ts: str) -> DataFrame:
    """Per (topic, partition): the first offset whose append time is at or
    after ``start_ts``; partitions with no such record are absent. One row
    per partition, so the result is tiny."""
    return (
        records.where(F.col("ts") >= F.lit(start_ts).cast("timestamp"))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("start_offset"))
    )


def kafka_source_options(servers: str, topics: Sequence[str], starting: str = "latest", max_records: int | None = None) -> dict[str, str]:
    """Options of a Kafka stream over ``topics``.

    ``starting`` is ``earliest``, ``latest``, or offsets for every partition.
    Records that the topic has already dropped are an error, not a silent gap.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting, "failOnDataLoss": "true"}
    return options | ({"maxOffsetsPerTrigger": str(max_records)} if max_records else {})


def stream_topics(spark: SparkSession, servers: str, topics: Sequence[str], starting: str = "latest", max_records: int | None = None) -> DataFrame:
    """Stream Kafka records with the columns of the other topic functions. Needs Spark's Kafka connector."""
    records = spark.readStream.format("kafka").options(**kafka_source_options(servers, topics, starting, max_records)).load()
    return records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), F.col("key").cast("string"), F.col("value").cast("string"))


def publish_stream(df: DataFrame, topic: str, servers: str, checkpoint: str) -> DataStreamWriter:
    """Write a stream of ``key`` and ``value`` to a Kafka topic, at least once."""
    records = df.select(F.col("key").cast("string"), F.col("value").cast("string"))
    options = {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}
    return records.writeStream.format("kafka").options(**options)
