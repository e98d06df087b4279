"""Log transport through a message broker: one topic per log.

These need Spark's Kafka connector on the classpath (the
``spark-sql-kafka-0-10`` package matching the Spark version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_reader_options(servers: str, topic: str, starting: str = "latest") -> dict[str, str]:
    """Options to consume ``topic``; without a saved position the stream starts at ``starting``."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting,
            "failOnDataLoss": "true"}


def topic_writer_options(servers: str, topic: str, checkpoint: str) -> dict[str, str]:
    """Options to publish to ``topic`` with the stream's progress kept in ``checkpoint``."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "checkpointLocation": checkpoint}


def as_records(lines: DataFrame) -> DataFrame:
    """Log lines as broker records: the line, unchanged, as the record value."""
    return lines.select(F.col("line").alias("value"))


def as_lines(records: DataFrame) -> DataFrame:
    """Broker records back to log lines."""
    return records.select(F.col("value").cast("string").alias("line"))


def publish_log(lines: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Forward a stream of log lines unchanged to ``topic``."""
    return as_records(lines).writeStream.format("kafka").options(
        **topic_writer_options(servers, topic, checkpoint)).start()


def stream_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Consume ``topic`` as a stream of text lines."""
    return as_lines(spark.readStream.format("kafka").options(**topic_reader_options(servers, topic, starting)).load())
