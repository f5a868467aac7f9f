"""What each user does next: live reports on neighbouring messages of one user.

Streams work batch by batch. State is one message per user, the last one, which
is handed from one batch to the next. It goes when the user's next message comes
or when the gap has passed, so state grows with the users of the last gap, not
with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clicks import is_blank_line
from shoplens.functions.urls import url_product
from shoplens.sources.text import parse_click_lines
from shoplens.streaming.sinks import EPOCH

SEARCH_GAP_SECONDS = 1800
SWITCH_GAP_SECONDS = 600

WAITING = "user string, msg_id long, at long, value string"


def message_pairs(messages: DataFrame, batch_id: int, folder: str, gap_seconds: int) -> DataFrame:
    """Each message of a stream batch, or still waiting from earlier ones, with its user's next one.

    ``messages`` has user, msg_id, arrival_ts and value. Returns user, msg_id,
    at (arrival in microseconds), value and next, which holds the next message's
    msg_id, at and value, or is null if none came within the gap. Messages that
    still wait go to ``<folder>/epoch=<id>`` for the next batch; those without a
    value are not waited for. A replayed batch starts from the same messages
    again. Messages are put in order of arrival, then msg_id.
    """
    spark = messages.sparkSession
    rows = messages.select("user", "msg_id", F.unix_micros("arrival_ts").alias("at"), "value")
    if batch_id > 0:
        rows = rows.union(spark.read.schema(WAITING).parquet(f"{folder}/{EPOCH}={batch_id - 1:012d}"))
    newest = F.lit(rows.agg(F.max("at")).first()[0]).cast("long")
    order = Window.partitionBy("user").orderBy("at", "msg_id")
    pairs = rows.where("user is not null").select("*", F.lead(F.struct("msg_id", "at", "value")).over(order).alias("next"))
    over = F.col("next").isNotNull() | (newest - F.col("at") > gap_seconds * 1_000_000)
    # A row without a user keeps the time of the newest message.
    clock = spark.range(1).select(F.lit(None).cast("string"), F.lit(None).cast("long"), newest, F.lit(None).cast("string"))
    waiting = pairs.where(~over & F.col("value").isNotNull()).drop("next").union(clock)
    waiting.write.mode("overwrite").parquet(f"{folder}/{EPOCH}={batch_id:012d}")
    return pairs.where(over)


def _clicks(messages: DataFrame) -> DataFrame:
    """Parsed messages; those without a click stay as rows without a user, as they too tell the time."""
    lines = messages.withColumn("value", F.when(is_blank_line("value"), F.lit("-")).otherwise(F.col("value")))
    return parse_click_lines(lines, "value", keep=["msg_id", "arrival_ts"])


def abandoned_searches(messages: DataFrame, batch_id: int, folder: str, gap_seconds: int = SEARCH_GAP_SECONDS) -> DataFrame:
    """Product clicks that their user follows with nothing for longer than the gap; arguments as in ``message_pairs``."""
    clicks = _clicks(messages).select(F.col("customer_ip").alias("user"), "msg_id", "arrival_ts", url_product("url").alias("value"))
    waited = F.col("next.at").isNull() | (F.col("next.at") - F.col("at") > gap_seconds * 1_000_000)
    found = message_pairs(clicks, batch_id, folder, gap_seconds).where(F.col("value").isNotNull() & waited)
    return found.select(
        "msg_id", F.col("user").alias("customer_ip"), F.col("value").alias("product"), F.timestamp_micros("at").alias("searched_at")
    )


def device_switches(messages: DataFrame, batch_id: int, folder: str, gap_seconds: int = SWITCH_GAP_SECONDS) -> DataFrame:
    """Messages whose user was on another device at most the gap before; arguments as in ``message_pairs``."""
    device = F.lower("device_type")
    known = F.when(device != "unknown", F.col("customer_ip"))
    clicks = _clicks(messages).select(known.alias("user"), "msg_id", "arrival_ts", device.alias("value"))
    soon = F.col("next.at") - F.col("at") <= gap_seconds * 1_000_000
    found = message_pairs(clicks, batch_id, folder, gap_seconds).where(soon & (F.col("value") != F.col("next.value")))
    return found.select(
        F.col("next.msg_id").alias("msg_id"),
        F.col("user").alias("customer_ip"),
        F.col("value").alias("from_device"),
        F.col("next.value").alias("to_device"),
        F.timestamp_micros("next.at").alias("switched_at"),
    )
