"""Streaming sources of click messages.

Every source yields the same shape: ``msg_id`` (an id increasing with
arrival) and ``value`` (one click line as text), so the parsing and the
aggregates downstream do not depend on the transport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored broker messages (Parquet files) as a stream.

    New files dropped into the folder are picked up by later triggers; the
    checkpoint records which files were read, so a restart reads each file
    once. Messages keep their stored columns.
    """
    reader = spark.readStream.schema(schemas.MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file source takes a folder; a table stored as one file is named
    through a one-name glob ('/dir/{name}'), which matches just that file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def kafka_lines(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic and keep each message's text value.

    The broker key is discarded. ``msg_id`` is the message offset, which is
    increasing within a topic partition; the partition is kept beside it.
    On first run the query starts from ``starting_offsets``; afterwards the
    checkpoint decides. The query stops with an error when the broker has
    deleted messages that it has not read yet. Needs the Spark Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_values(reader.load())


def kafka_values(records: DataFrame) -> DataFrame:
    """Kafka records to (msg_id, topic, partition_no, arrival_ts, value)."""
    return records.select(
        F.col("offset").alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Read click lines from a TCP socket (no replay: for trials only)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()


def messages(stream: DataFrame) -> DataFrame:
    """Keep each message's id and text value."""
    return stream.select("msg_id", "value")
