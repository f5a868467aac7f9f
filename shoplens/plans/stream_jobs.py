"""Streaming click jobs.

Each job has two forms:

- ``start_<job>(messages, out_dir, ...)`` starts the long-running query on
  any message stream (Kafka, files) and returns the ``StreamingQuery``.
  Output goes to ``<out_dir>/report`` and the checkpoint to
  ``<out_dir>/checkpoint``: one checkpoint per query, so a restart resumes
  where it stopped.
- ``<job>(spark, data_dir)`` replays the stored ``click_stream`` messages
  through the same query until they are all processed, then returns the
  report as it stands at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.clicks import click_columns, click_date, event_time, line_fields
from shoplens.operators.ordering import late_rows
from shoplens.schemas import CLICK_FIELDS, CLICK_LOG
from shoplens.session import run_dir
from shoplens.sources.tables import read_table, table_path
from shoplens.sources.text import click_line_problem, parse_click_lines
from shoplens.streaming import aggregates as agg
from shoplens.streaming import followers, sinks
from shoplens.streaming.retries import GAP_SECONDS, fresh_clicks
from shoplens.streaming.sources import messages, table_stream

LATE_DELAY_SECONDS = 600
#: The columns within which a broker's message ids (offsets) count.
PARTITION = ("topic", "partition_no")


def _replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages(table_stream(spark, table_path(data_dir, "click_stream")))


def start_aggregate(
    msgs: DataFrame,
    out_dir: str,
    build: Callable[[DataFrame], DataFrame],
    every: str = "30 seconds",
    mode: str = "update",
    available_now: bool = False,
) -> StreamingQuery:
    """Parse messages, aggregate them with ``build`` and start the report."""
    report = build(agg.clicks_from_messages(msgs))
    return sinks.start_report(
        report, out_dir + "/report", out_dir + "/checkpoint", every, mode, available_now=available_now
    )


def _run_aggregate(spark, data_dir, job, build, keys, mode="update") -> DataFrame:
    out = run_dir(spark, job)
    q = start_aggregate(_replay(spark, data_dir), out, build, mode=mode, available_now=True)
    q.awaitTermination()
    return sinks.read_report(spark, out + "/report", keys, mode)


# Report intervals of the long-running jobs.
PRODUCT_EVERY = "30 seconds"
DEVICE_EVERY = "10 seconds"
WINDOW_EVERY = "10 seconds"


def start_running_product_searches(msgs: DataFrame, out_dir: str, every: str = PRODUCT_EVERY) -> StreamingQuery:
    """Clicks per product since the start, reported every 30 s."""
    return start_aggregate(msgs, out_dir, agg.running_product_searches, every)


def start_running_device_time(msgs: DataFrame, out_dir: str, every: str = DEVICE_EVERY) -> StreamingQuery:
    """Time per device since the start, reported every 10 s."""
    return start_aggregate(msgs, out_dir, agg.running_device_time, every)


def start_time_per_user(
    msgs: DataFrame, out_dir: str, every: str = PRODUCT_EVERY, available_now: bool = False
) -> StreamingQuery:
    """Time per user since the start, reported every 30 s."""
    return start_aggregate(msgs, out_dir, agg.running_user_time, every, available_now=available_now)


def start_window_searchers(
    msgs: DataFrame, out_dir: str, size="30 seconds", watermark=None, every: str = PRODUCT_EVERY, available_now: bool = False
) -> StreamingQuery:
    """Approximate distinct users per product in each 30 s event-time window."""
    return start_aggregate(
        msgs, out_dir, lambda c: agg.window_searchers(c, size, watermark), every, available_now=available_now
    )


def start_sliding_device_time(
    msgs: DataFrame, out_dir: str, size="60 seconds", slide="30 seconds", watermark=None, every: str = WINDOW_EVERY
) -> StreamingQuery:
    """Time per device over the last minute, every 30 s, on 10 s batches."""
    return start_aggregate(msgs, out_dir, lambda c: agg.sliding_device_time(c, size, slide, watermark), every)


def start_tumbling_product_searches(
    msgs: DataFrame, out_dir: str, size="30 seconds", watermark=None, every: str = PRODUCT_EVERY
) -> StreamingQuery:
    """Clicks per product in each 30 s event-time window."""
    return start_aggregate(msgs, out_dir, lambda c: agg.tumbling_product_searches(c, size, watermark), every)


def start_tumbling_device_hits(
    msgs: DataFrame, out_dir: str, size="10 seconds", watermark=None, every: str = DEVICE_EVERY
) -> StreamingQuery:
    """Hits per device type in each 10 s event-time window."""
    return start_aggregate(msgs, out_dir, lambda c: agg.tumbling_device_hits(c, size, watermark), every)


def start_sliding_total_hits(
    msgs: DataFrame, out_dir: str, size="60 seconds", slide="30 seconds", watermark=None, every: str = WINDOW_EVERY
) -> StreamingQuery:
    """All hits in the last minute, every 30 s."""
    return start_aggregate(msgs, out_dir, lambda c: agg.sliding_total_hits(c, size, slide, watermark), every)


# -- running totals ------------------------------------------------------------


def running_product_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per product since the start (reported every 30 s in production)."""
    return _run_aggregate(spark, data_dir, "running_product_searches", agg.running_product_searches, ["product"])


def running_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time per device since the start (reported every 10 s in production)."""
    return _run_aggregate(spark, data_dir, "running_device_time", agg.running_device_time, ["device_type"])


def stream_time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time per user over the replayed stream."""
    return _run_aggregate(spark, data_dir, "stream_time_per_user", agg.running_user_time, ["customer_ip"])


def start_country_time(
    msgs: DataFrame, lookup: DataFrame, out_dir: str, every: str = PRODUCT_EVERY, available_now: bool = False
) -> StreamingQuery:
    """Clicks and time per lookup country since the start, reported every 30 s."""

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = agg.country_time(agg.clicks_from_messages(batch), lookup)
        sinks.add_to_totals(changes, out_dir + "/report", batch_id, ["country"])

    return sinks.start_batches(msgs, write, out_dir + "/checkpoint", every, available_now)


def stream_country_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clicks and time per lookup country over the replayed stream."""
    out = run_dir(spark, "stream_country_time")
    lookup = read_table(spark, data_dir, "ip_lookup")
    start_country_time(_replay(spark, data_dir), lookup, out, available_now=True).awaitTermination()
    return sinks.read_report(spark, out + "/report", ["country"], "complete")


def start_searches_without_retries(
    stream: DataFrame, out_dir: str, gap_seconds: int = GAP_SECONDS, every: str = PRODUCT_EVERY, available_now: bool = False
) -> StreamingQuery:
    """Clicks per product since the start, messages that the producer sent again counted once.

    ``stream`` needs topic and arrival_ts beside msg_id and value.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_clicks(batch, batch_id, out_dir + "/recent", gap_seconds)
        changes = agg.running_product_searches(agg.clicks_from_messages(fresh))
        sinks.add_to_totals(changes, out_dir + "/report", batch_id, ["product"])

    return sinks.start_batches(stream, write, out_dir + "/checkpoint", every, available_now)


def stream_dedupe_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running clicks per product over the replayed stream, producer retries counted once."""
    out = run_dir(spark, "stream_dedupe_retries")
    stream = table_stream(spark, table_path(data_dir, "click_stream"))
    start_searches_without_retries(stream, out, available_now=True).awaitTermination()
    return sinks.read_report(spark, out + "/report", ["product"], "complete")


# -- the live feed in the click log ------------------------------------------------


def store_click_log(clicks: DataFrame, table: str) -> None:
    """Start a click table at ``table``, by day, from the historical log."""
    source = [F.lit(None).cast(CLICK_LOG[c].dataType).alias(c) for c in (*PARTITION, "msg_id")]
    rows = clicks.select(*CLICK_FIELDS, *source)
    _by_day(rows, "log").write.mode("error").partitionBy("event_date", "origin").parquet(table)


def _by_day(clicks: DataFrame, origin: str) -> DataFrame:
    days = clicks.select("*", click_date("access_date").alias("event_date"), F.lit(origin).alias("origin"))
    return days.hint("rebalance", "event_date")


def read_click_log(spark: SparkSession, table: str) -> DataFrame:
    """The click table: nine click columns, msg_id (null for the historical log) and event_date."""
    return spark.read.schema(CLICK_LOG).parquet(table).select(*CLICK_FIELDS, "msg_id", "event_date")


def start_log_merge(
    stream: DataFrame, table: str, state_dir: str, gap_seconds: int = GAP_SECONDS, every: str = "5 minutes",
    available_now: bool = False,
) -> StreamingQuery:
    """Add the feed's clicks to a click table, each once, without blank lines and retries.

    Every batch fills its own ``origin`` partitions inside the days, so a
    replayed batch replaces what it wrote and nothing else. Messages that
    another run stored already are skipped by their topic, partition and
    msg_id, as a broker numbers each partition on its own. ``state_dir`` belongs
    to one run: its name tells the run's partitions from others'.
    """
    run = hashlib.sha256(state_dir.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        origin = f"feed-{run}-{batch_id:012d}"
        fresh = fresh_clicks(batch, batch_id, state_dir + "/recent", gap_seconds)
        clicks = _by_day(parse_click_lines(fresh, "value", keep=[*PARTITION, "msg_id"]), origin)
        first, last = clicks.agg(F.min("event_date"), F.max("event_date")).first()
        # Only the days of this batch can hold its messages.
        days = F.col("event_date").isNull() | F.col("event_date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
        stored = batch.sparkSession.read.schema(CLICK_LOG).parquet(table)
        stored = stored.where(days & F.col("msg_id").isNotNull() & (F.col("origin") != origin)).select(*PARTITION, "msg_id")
        new = clicks.join(stored, [*PARTITION, "msg_id"], "left_anti").select(*CLICK_LOG.names)
        new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "origin").parquet(table)

    return sinks.start_batches(stream, write, state_dir + "/checkpoint", every, available_now)


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log stored by day, brought up to date from the live feed, each click once."""
    out = run_dir(spark, "merge_feed_into_log")
    store_click_log(read_table(spark, data_dir, "webclicks"), out + "/clicks")
    stream = table_stream(spark, table_path(data_dir, "click_stream"))
    start_log_merge(stream, out + "/clicks", out + "/feed", available_now=True).awaitTermination()
    return read_click_log(spark, out + "/clicks")


# -- event-time windows ------------------------------------------------------------


def sliding_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time per device in 60 s windows every 30 s, over the replayed stream."""
    return _run_aggregate(
        spark, data_dir, "sliding_device_time", agg.sliding_device_time, ["window_start", "window_end", "device_type"]
    )


def tumbling_product_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per product per 30 s window, over the replayed stream."""
    return _run_aggregate(
        spark, data_dir, "tumbling_product_searches", agg.tumbling_product_searches, ["window_start", "window_end", "product"]
    )


def tumbling_device_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per device per 10 s window, over the replayed stream."""
    return _run_aggregate(
        spark, data_dir, "tumbling_device_hits", agg.tumbling_device_hits, ["window_start", "window_end", "device_type"]
    )


def sliding_total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hits in 60 s windows every 30 s, over the replayed stream."""
    return _run_aggregate(
        spark, data_dir, "sliding_total_hits", agg.sliding_total_hits, ["window_start", "window_end"]
    )


def stream_window_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per product per 30 s window, over the replayed stream."""
    return _run_aggregate(
        spark, data_dir, "stream_window_searchers", agg.window_searchers, ["window_start", "window_end", "product"]
    )


# -- raw messages --------------------------------------------------------------------


def start_message_copy(msgs: DataFrame, out_dir: str, every: str | None = None, available_now: bool = False):
    """Keep (msg_id, value) of every message in Parquet files."""
    return sinks.start_files(
        msgs.select("msg_id", "value"), out_dir + "/messages", out_dir + "/checkpoint", "parquet", every, available_now
    )


def read_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's id and value, copied by a checkpointed stream."""
    out = run_dir(spark, "read_click_stream")
    start_message_copy(_replay(spark, data_dir), out, available_now=True).awaitTermination()
    return spark.read.parquet(out + "/messages")


def start_archive(msgs: DataFrame, out_dir: str, every: str = "20 seconds", available_now: bool = False):
    """Land raw lines as text files, one set of files per batch."""
    return sinks.start_files(
        msgs.select("value"), out_dir + "/lines", out_dir + "/checkpoint", "text", every, available_now
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived lines, split on '\\n' only so carriage returns are kept."""
    return spark.read.option("lineSep", "\n").text(folder)


def archive_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values landed as text files by the stream, read back."""
    out = run_dir(spark, "archive_click_stream")
    start_archive(_replay(spark, data_dir), out, available_now=True).awaitTermination()
    return read_archive(spark, out + "/lines")


def start_quarantine(msgs: DataFrame, out_dir: str, every: str | None = "30 seconds", available_now: bool = False):
    """Append malformed messages with the reason to a quarantine table."""
    bad = msgs.select("msg_id", "value", click_line_problem("value").alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return sinks.start_files(bad, out_dir + "/quarantine", out_dir + "/checkpoint", "parquet", every, available_now)


def quarantine_bad_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages with the reason, written by the stream."""
    out = run_dir(spark, "quarantine_bad_click_lines")
    start_quarantine(_replay(spark, data_dir), out, available_now=True).awaitTermination()
    return spark.read.parquet(out + "/quarantine")


def start_publish(msgs: DataFrame, servers: str, topic: str, checkpoint: str, every: str | None = None):
    """Forward message values unchanged to another topic (at least once)."""
    w = (
        msgs.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if every:
        w = w.trigger(processingTime=every)
    return w.start()


# -- late rows ---------------------------------------------------------------------------


def _late_writer(out_dir: str, delay_seconds: int, by: tuple[str, ...]):
    def write(batch: DataFrame, batch_id: int) -> None:
        clicks = parse_click_lines(batch, "value", keep=[*by, "msg_id"])
        rows = clicks.select(*by, "msg_id", event_time("access_date", "access_time").alias("event_ts")).where("event_ts is not null")
        # Batches are numbered without gaps, and each keeps the highest time up to its end.
        if batch_id > 0:
            high = batch.sparkSession.read.parquet(f"{out_dir}/high_water/{sinks.EPOCH}={batch_id - 1:012d}")
            # It stands before all messages of the batch.
            rows = rows.union(high.select(*by, F.lit(-1).cast("long").alias("msg_id"), "event_ts"))
        late = late_rows(rows, "msg_id", "event_ts", delay_seconds, by=by)
        late.write.mode("overwrite").parquet(f"{out_dir}/late/{sinks.EPOCH}={batch_id:012d}")
        high = rows.groupBy(*by).agg(F.max("event_ts").alias("event_ts")).where("event_ts is not null")
        high.write.mode("overwrite").parquet(f"{out_dir}/high_water/{sinks.EPOCH}={batch_id:012d}")

    return write


def start_late_report(
    msgs: DataFrame, out_dir: str, delay_seconds: int = LATE_DELAY_SECONDS, every: str | None = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Write rows that arrive more than ``delay_seconds`` behind the highest
    event time seen so far to a side table. The highest time of each batch is
    kept beside it, so the next batch (or a restart) continues from it.

    Messages are compared within their topic partition if ``msgs`` names it
    (topic, partition_no), as msg_id then counts there only."""
    by = tuple(c for c in PARTITION if c in msgs.columns)
    return sinks.start_batches(msgs, _late_writer(out_dir, delay_seconds, by), out_dir + "/checkpoint", every, available_now)


def late_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows more than ten minutes behind the stream's event time, with their lag."""
    out = run_dir(spark, "late_click_report")
    start_late_report(_replay(spark, data_dir), out, available_now=True).awaitTermination()
    return spark.read.parquet(out + "/late").select("msg_id", "event_ts", "lag_seconds")


# -- progress of topic partitions ---------------------------------------------------------


def message_times(msgs: DataFrame) -> DataFrame:
    """(topic, partition_no, msg_id, event_ts) of every message, blank and malformed ones included.

    The fields come out of a one-row generator, so a line is split once,
    however often its time is referred to or filtered.
    """
    fields = msgs.select(*PARTITION, "msg_id", line_fields("value").alias("_fields"))
    typed = fields.select(*PARTITION, "msg_id", F.inline(F.array(F.struct(*click_columns(F.col("_fields"))[:2]))))
    return typed.select(*PARTITION, "msg_id", event_time("access_date", "access_time").alias("event_ts"))


def _progress_writer(out_dir: str, delay_seconds: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = message_times(batch).persist()
        try:
            add(rows, batch_id)
        finally:
            rows.unpersist()

    def add(rows: DataFrame, batch_id: int) -> None:
        now = rows.groupBy(*PARTITION).agg(F.count("*").alias("n"), F.max("event_ts").alias("newest"))
        # Batches are numbered without gaps, and each keeps the totals up to its end.
        if batch_id > 0:
            known = rows.sparkSession.read.parquet(f"{out_dir}/progress/{sinks.EPOCH}={batch_id - 1:012d}")
        else:
            known = now.where(F.lit(False)).select(*PARTITION, F.col("n").alias("n_messages"), F.col("newest").alias("newest_event_ts"), F.col("n").alias("n_late"))
        high = known.select(*PARTITION, F.lit(-1).cast("long").alias("msg_id"), F.col("newest_event_ts").alias("event_ts"))
        # The newest time so far stands before all offsets of its partition.
        late = late_rows(rows.union(high), "msg_id", "event_ts", delay_seconds, by=PARTITION)
        late = late.groupBy(*PARTITION).agg(F.count("*").alias("late"))
        total = known.join(now, list(PARTITION), "full").join(late, list(PARTITION), "left").select(
            *PARTITION,
            (F.coalesce("n_messages", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("n_messages"),
            F.greatest("newest_event_ts", "newest").alias("newest_event_ts"),
            (F.coalesce("n_late", F.lit(0)) + F.coalesce("late", F.lit(0))).alias("n_late"),
        )
        total.write.mode("overwrite").parquet(f"{out_dir}/progress/{sinks.EPOCH}={batch_id:012d}")

    return write


def start_partition_progress(
    stream: DataFrame, out_dir: str, delay_seconds: int = LATE_DELAY_SECONDS, every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep, for each partition of a topic, its messages, newest click and late clicks.

    ``msg_id`` is the offset, which counts within a partition only. A click is
    late when it is more than ``delay_seconds`` older than the newest click at
    smaller offsets of its partition.
    """
    write = _progress_writer(out_dir, delay_seconds)
    return sinks.start_batches(stream, write, out_dir + "/checkpoint", every, available_now)


def read_partition_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest state of every partition, and how far it is behind the newest click of its topic."""
    rows = sinks.read_report(spark, out_dir + "/progress", list(PARTITION), "complete")
    newest = F.max("newest_event_ts").over(Window.partitionBy("topic"))
    behind = F.unix_seconds(newest) - F.unix_seconds("newest_event_ts")
    return rows.select(*PARTITION, "n_messages", "newest_event_ts", behind.alias("behind_seconds"), "n_late")


def partition_progress(spark: SparkSession, topic_path: str) -> DataFrame:
    """Progress of all partitions of a topic stored as Parquet files of messages."""
    out = run_dir(spark, "partition_progress")
    start_partition_progress(table_stream(spark, topic_path), out, available_now=True).awaitTermination()
    return read_partition_progress(spark, out)


# -- what users do next ---------------------------------------------------------------------


def _start_follower_report(stream, out_dir, report, gap_seconds, every, available_now) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        found = report(batch, batch_id, out_dir + "/waiting", gap_seconds)
        found.write.mode("overwrite").parquet(f"{out_dir}/report/{sinks.EPOCH}={batch_id:012d}")

    return sinks.start_batches(stream, write, out_dir + "/checkpoint", every, available_now)


def start_abandoned_searches(
    stream: DataFrame, out_dir: str, gap_seconds: int = followers.SEARCH_GAP_SECONDS, every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Report each product click once its user has done nothing for the gap.

    ``stream`` needs arrival_ts beside msg_id and value, here and for device switches.
    """
    return _start_follower_report(stream, out_dir, followers.abandoned_searches, gap_seconds, every, available_now)


def start_device_switches(
    stream: DataFrame, out_dir: str, gap_seconds: int = followers.SWITCH_GAP_SECONDS, every: str = "30 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Report each user who goes on within the gap on another device."""
    return _start_follower_report(stream, out_dir, followers.device_switches, gap_seconds, every, available_now)


def abandoned_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product clicks followed by nothing for half an hour, over the replayed stream."""
    out = run_dir(spark, "abandoned_searches")
    start_abandoned_searches(table_stream(spark, table_path(data_dir, "click_stream")), out, available_now=True).awaitTermination()
    return sinks.read_report(spark, out + "/report", ["msg_id"], "append")


def device_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switches to another device within ten minutes, over the replayed stream."""
    out = run_dir(spark, "device_switches")
    start_device_switches(table_stream(spark, table_path(data_dir, "click_stream")), out, available_now=True).awaitTermination()
    return sinks.read_report(spark, out + "/report", ["msg_id"], "append")


# -- one read, several outputs ---------------------------------------------------------


def _ingest_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        epoch = f"{sinks.EPOCH}={batch_id:012d}"
        batch = batch.persist()
        try:
            batch.select("value").write.mode("overwrite").option("lineSep", "\n").text(f"{out_dir}/lines/{epoch}")
            clicks = agg.clicks_from_messages(batch)
            clicks.write.mode("overwrite").parquet(f"{out_dir}/clicks/{epoch}")
            bad = batch.select("msg_id", "value", click_line_problem("value").alias("reason")).where(
                F.col("reason").isNotNull()
            )
            bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{epoch}")
        finally:
            batch.unpersist()

    return write


def start_click_ingest(
    msgs: DataFrame, out_dir: str, every: str = "20 seconds", available_now: bool = False
) -> StreamingQuery:
    """Read the feed once and land three outputs per batch.

    ``lines`` keeps the raw values as text (the archive), ``clicks`` the
    typed click rows with their msg_id, and ``quarantine`` the malformed
    messages with the reason. Every batch writes its own epoch folder in
    each output and a replayed batch replaces its folders whole, so a
    restart from the checkpoint neither loses nor repeats a message.
    """
    w = msgs.select("msg_id", "value").writeStream.option("checkpointLocation", out_dir + "/checkpoint")
    w = w.foreachBatch(_ingest_writer(out_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


def read_ingested(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    """One output of ``start_click_ingest``: 'lines', 'clicks' or 'quarantine'."""
    if output == "lines":
        return spark.read.option("lineSep", "\n").text(f"{out_dir}/lines").select("value")
    return spark.read.parquet(f"{out_dir}/{output}").drop(sinks.EPOCH)
