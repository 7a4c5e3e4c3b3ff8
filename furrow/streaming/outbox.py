"""Publish response files from an outbox folder as topic records, once each.

A file stream over the outbox reads only ``*.json`` files at any depth; the
stream's checkpoint remembers every file already published, so a restart
publishes only new files. Without a broker in reach, records go to a
Parquet sink with the same (topic, value) layout a Kafka sink takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def outbox_stream(spark: SparkSession, outbox: str, topic: str) -> DataFrame:
    lines = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.json")
        .option("recursiveFileLookup", "true")
        .load(outbox)
    )
    return lines.select(F.lit(topic).alias("topic"), F.col("value"))


def publish_outbox(spark: SparkSession, outbox: str, topic: str, sink: str, checkpoint: str, kafka: dict | None = None) -> None:
    """Publish every new outbox line to ``topic``; drains what is there, then stops.

    With ``kafka`` options (for example ``kafka.bootstrap.servers``) records
    go to the broker; otherwise to Parquet files at ``sink``.
    """
    writer = outbox_stream(spark, outbox, topic).writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if kafka:
        for k, v in kafka.items():
            writer = writer.option(k, v)
        query = writer.format("kafka").start()
    else:
        query = writer.format("parquet").option("path", sink).start()
    query.awaitTermination()
