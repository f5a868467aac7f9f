"""Streaming jobs: the final report equals the batch answer, and a restart
from the checkpoint neither loses nor repeats a message."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import stream_jobs
from shoplens.streaming import aggregates as agg
from shoplens.streaming import sinks
from shoplens.streaming.sources import messages, table_stream
from tests.oracle import assert_same_rows, reference_sql

WITH_SQL = [
    "running_product_searches",
    "running_device_time",
    "stream_time_per_user",
    "stream_country_time",
    "sliding_device_time",
    "sliding_total_hits",
    "tumbling_product_searches",
    "tumbling_device_hits",
    "read_click_stream",
    "archive_click_stream",
    "quarantine_bad_click_lines",
    "late_click_report",
    "stream_dedupe_retries",
    "merge_feed_into_log",
]


def test_window_searchers_within_five_percent(spark, sf_dir):
    approx = stream_jobs.stream_window_searchers(spark, sf_dir)
    exact = (
        agg.clicks_from_messages(spark.read.parquet(os.path.join(sf_dir, "click_stream.parquet")))
        .transform(lambda c: c)
    )
    from shoplens.functions.clicks import event_time, user_key
    from shoplens.functions.urls import url_product

    exact = (
        exact.select(
            event_time("access_date", "access_time").alias("ts"),
            url_product("url").alias("product"),
            user_key().alias("u"),
        )
        .where("ts IS NOT NULL AND product IS NOT NULL AND u IS NOT NULL")
        .groupBy(F.window("ts", "30 seconds").start.alias("window_start"), "product")
        .agg(F.count_distinct("u").alias("exact"))
    )
    joined = exact.join(approx, ["window_start", "product"], "full_outer").collect()
    assert joined
    for r in joined:
        assert r.exact is not None and r.n_users is not None
        assert abs(r.n_users - r.exact) <= -(-r.exact * 5 // 100)


def _split_stream(sf_dir, folder, parts):
    table = pq.read_table(os.path.join(sf_dir, "click_stream.parquet"))
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(i * step, step)))
    return paths


def test_archive_restart_exactly_once(spark, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    pieces = _split_stream(sf_dir, src, 3)
    for i, (path, t) in enumerate(pieces):
        pq.write_table(t, path)
        q = stream_jobs.start_archive(messages(table_stream(spark, src)), out, available_now=True)
        q.awaitTermination()
    got = stream_jobs.read_archive(spark, out + "/lines")
    assert_same_rows(got, sf_dir, reference_sql("archive_click_stream"))


def test_kafka_values_shape(spark):
    records = spark.createDataFrame(
        [(b"k", b"line\twith\tfields\r", "clicks", 0, 7, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    from shoplens.streaming.sources import kafka_values

    row = kafka_values(records).collect()[0]
    assert row.msg_id == 7 and row.value == "line\twith\tfields\r" and row.partition_no == 0


def test_late_report_across_batches(spark, sf_dir, tmp_path):
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    for path, t in _split_stream(sf_dir, src, 3):
        pq.write_table(t, path)
    # One file per batch: the highest event time so far is carried between batches.
    msgs = messages(table_stream(spark, src, max_files_per_trigger=1))
    stream_jobs.start_late_report(msgs, out, available_now=True).awaitTermination()
    assert len([p for p in os.listdir(out + "/late") if p.startswith("epoch=")]) == 3
    got = spark.read.parquet(out + "/late").select("msg_id", "event_ts", "lag_seconds")
    assert_same_rows(got, sf_dir, reference_sql("late_click_report"))


def test_retries_across_batches(spark, tmp_path):
    import datetime as dt

    from shoplens import schemas
    from shoplens.streaming.retries import fresh_clicks

    base = dt.datetime(2026, 3, 5, 0, 0, 0)

    def message(msg_id, seconds, value, topic="t"):
        return (msg_id, topic, msg_id % 2, base + dt.timedelta(seconds=seconds), value)

    # Made-up messages. 'a' is sent again after 3 s, and after 4 more seconds in the next batch: a chain of
    # retries. 'd' comes for the first time, an hour behind the newest message, and must stay.
    batches = [
        [message(0, 0, "a"), message(1, 3, "a"), message(2, 0, "b"), message(3, 1, "a", "other"), message(4, 1, " ")],
        [message(5, 7, "a"), message(6, 6, "b"), message(7, 3600, "c")],
        [message(8, 30, "d"), message(9, 3605, "c"), message(10, 3611, "c")],
    ]
    kept = []
    for number, rows in enumerate(batches):
        for _ in range(2):  # a replayed batch gives the same answer
            batch = spark.createDataFrame(rows, schemas.MESSAGES)
            found = sorted(r.msg_id for r in fresh_clicks(batch, number, str(tmp_path / "recent")).collect())
        kept += found
    assert kept == [0, 2, 3, 6, 7, 8, 10]


def test_country_time_restart(spark, sf_dir, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    lookup = spark.read.parquet(os.path.join(sf_dir, "ip_lookup.parquet"))
    for path, t in _split_stream(sf_dir, src, 2):
        pq.write_table(t, path)
        msgs = messages(table_stream(spark, src))
        stream_jobs.start_country_time(msgs, lookup, out, available_now=True).awaitTermination()
    got = sinks.read_report(spark, out + "/report", ["country"], "complete")
    assert_same_rows(got, sf_dir, reference_sql("stream_country_time"))


def test_window_searchers_restart(spark, tiny_dir, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    for path, t in _split_stream(tiny_dir, src, 2):
        pq.write_table(t, path)
        stream_jobs.start_window_searchers(messages(table_stream(spark, src)), out, available_now=True).awaitTermination()
    keys = ["window_start", "window_end", "product"]
    got = sinks.read_report(spark, out + "/report", keys)
    whole = stream_jobs.stream_window_searchers(spark, tiny_dir)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_log_merge_adds_each_message_once(spark, sf_dir, tmp_path):
    src, table = str(tmp_path / "src"), str(tmp_path / "clicks")
    stream_jobs.store_click_log(spark.read.parquet(os.path.join(sf_dir, "webclicks.parquet")), table)
    for path, t in _split_stream(sf_dir, src, 2):
        pq.write_table(t, path)
        # The second start resumes from the first one's checkpoint.
        stream_jobs.start_log_merge(table_stream(spark, src), table, str(tmp_path / "one"), available_now=True).awaitTermination()
    # Another run reads everything again, in other batches.
    again = table_stream(spark, src, max_files_per_trigger=2)
    stream_jobs.start_log_merge(again, table, str(tmp_path / "two"), available_now=True).awaitTermination()
    assert_same_rows(stream_jobs.read_click_log(spark, table), sf_dir, reference_sql("merge_feed_into_log"))
