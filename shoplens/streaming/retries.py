"""Recognising messages that a producer sent again.

A message is a retry when the nearest earlier message with the same topic and
value arrived at most ``gap_seconds`` before it. Streams work batch by batch:
the arrivals of the last minutes are handed from one batch to the next, so
state stays small, and a message seen for the first time is never dropped,
however late it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clicks import is_blank_line
from shoplens.streaming.sinks import EPOCH

GAP_SECONDS = 5
#: How far one topic partition may lag behind another without a retry slipping through.
LAG_SECONDS = 600


def value_digest() -> Column:
    """128 bits that stand for a message's text, however long it is."""
    return F.unhex(F.md5("value")).alias("digest")


def without_retries(messages: DataFrame, gap_seconds: int = GAP_SECONDS, recent: DataFrame | None = None) -> DataFrame:
    """``messages`` (msg_id, topic, arrival_ts, value, ...) that are no retries.

    ``recent`` holds arrivals (topic, digest, arrival_ts) of earlier batches.
    Messages without an arrival time are kept.
    """
    rows = messages.select("*", value_digest(), F.lit(True).alias("_new"))
    if recent is not None:
        rows = rows.unionByName(recent.withColumn("_new", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy("topic", "digest").orderBy("arrival_ts", F.col("_new"), "msg_id")
    passed = F.unix_micros("arrival_ts") - F.unix_micros(F.lag("arrival_ts").over(order))
    marked = rows.withColumn("_retry", F.coalesce(passed <= gap_seconds * 1_000_000, F.lit(False)))
    return marked.where("_new and not _retry").drop("_new", "_retry", "digest")


def fresh_clicks(batch: DataFrame, batch_id: int, folder: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The click messages of a stream batch without blank lines and retries.

    Recent arrivals go to ``<folder>/epoch=<id>`` for the next batch; a
    replayed batch starts from the same arrivals again.
    """
    spark = batch.sparkSession
    lines = batch.where(~is_blank_line("value"))
    seen = lines.select("topic", value_digest(), "arrival_ts")
    recent = None
    if batch_id > 0:
        recent = spark.read.schema(seen.schema).parquet(f"{folder}/{EPOCH}={batch_id - 1:012d}")
        seen = seen.union(recent)
    newest = seen.agg(F.max("arrival_ts")).first()[0]
    held = F.col("arrival_ts") >= F.lit(newest).cast("timestamp") - F.expr(f"interval {gap_seconds + LAG_SECONDS} seconds")
    seen.where(held).distinct().write.mode("overwrite").parquet(f"{folder}/{EPOCH}={batch_id:012d}")
    return without_retries(lines, gap_seconds, recent)
