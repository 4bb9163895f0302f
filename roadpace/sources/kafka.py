"""Broker envelopes: reading a topic into wire lines and publishing lines.

The envelope transforms are plain DataFrame functions; the connector calls
(`format("kafka")`) need the Spark Kafka package on the classpath and a
reachable broker, so they are thin and kept apart.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

PUBLISH_KEY = "SpeedSensor"
PARTITIONS = 2


def from_envelope(raw: DataFrame) -> DataFrame:
    """Kafka source rows -> the sensor_records layout (key and value as text)."""
    return raw.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               streaming: bool = True) -> DataFrame:
    """Subscribe to a topic; ``streaming=False`` replays it as a batch."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return from_envelope(raw)


def to_envelope(lines: DataFrame, value: str = "line", id_col: str = "reading_id", seed: int = 42,
                partitions: int = PARTITIONS, key: str = PUBLISH_KEY) -> DataFrame:
    """Wire lines -> broker records: constant key and a partition drawn per record
    from a seeded hash of its id, so a retried job sends each record to the same
    partition."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(partitions)).cast("int")
    return lines.withColumns({"key": F.lit(key), "value": F.col(value), "partition": draw})


def write_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish records with leader acknowledgement (``acks=1``).

    A batch write returns when the producer has flushed, and raises if a send failed for
    good; see :func:`send_or_keep` for jobs that go on.
    """
    out = records.select("key", "value", "partition")
    options = {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "1"}
    if records.isStreaming:
        writer = out.writeStream.format("kafka").options(**options)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    out.write.format("kafka").options(**options).save()
    return None


def send_or_keep(records: DataFrame, send: Callable[[DataFrame], object], unsent: str) -> int:
    """Sends records partition by partition; those of a partition whose sending fails are logged and appended to the folder ``unsent``.

    Returns how many partitions failed.  Some records of a failed one may have reached the broker: sending the kept ones later repeats them,
    and readers recognise them by their value.
    """
    failed = 0
    for partition in range(PARTITIONS):
        part = records.filter(F.col("partition") == partition)
        try:
            send(part)
        except (Py4JJavaError, PySparkException) as error:
            log.error("records of partition %d not sent, kept in %s: %s", partition, unsent, error)
            part.withColumn("failed_at", F.current_timestamp()).write.mode("append").parquet(unsent)
            failed += 1
    return failed
