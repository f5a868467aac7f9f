"""Lateness within the partitions of a topic, whose offsets repeat. All messages are made up for the test."""

import datetime as dt

from shoplens import schemas
from shoplens.operators.ordering import late_rows
from shoplens.plans import stream_jobs
from shoplens.streaming.sources import table_stream


def _rows(*items):
    out = []
    for partition, offset, time in items:
        value = "\t".join(["2024-01-01", time, "192.0.2.1", "GET", "198.51.100.1", "u", "1", "r", "d"]) if time else ""
        out.append((offset, "clicks", partition, dt.datetime(2024, 1, 2), value))
    return out


FIRST = _rows((0, 0, "10:00:00"), (1, 0, "09:00:00"), (0, 1, "09:49:59"), (1, 1, "09:01:00"), (1, 2, None))
SECOND = _rows((0, 2, "09:50:00"), (1, 3, "08:50:00"), (0, 3, "10:30:00"), (2, 0, None))


def test_late_rows_compare_within_a_partition(spark):
    rows = [(0, 0, 1000), (1, 0, 100), (0, 1, 300), (1, 1, 150)]
    df = spark.createDataFrame(rows, "partition_no INT, msg_id BIGINT, s BIGINT").selectExpr("partition_no", "msg_id", "timestamp_seconds(s) AS ts")
    late = late_rows(df, "msg_id", "ts", 60, by=("partition_no",)).collect()
    assert [(r.partition_no, r.msg_id, r.lag_seconds) for r in late] == [(0, 1, 700)]


def test_progress_continues_after_a_restart(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(topic)
        stream_jobs.start_partition_progress(table_stream(spark, topic), out, available_now=True).awaitTermination()
    rows = sorted(stream_jobs.read_partition_progress(spark, out).collect())
    assert [(r.partition_no, r.n_messages, r.behind_seconds, r.n_late) for r in rows] == [
        (0, 4, 0, 1),
        (1, 4, 5340, 1),
        (2, 1, None, 0),
    ]


def test_log_merge_keeps_messages_whose_offsets_repeat(spark, tmp_path):
    topic, table = str(tmp_path / "topic"), str(tmp_path / "clicks")
    log = spark.createDataFrame([], schemas.CLICKS)
    stream_jobs.store_click_log(log, table)
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(topic)
        stream_jobs.start_log_merge(table_stream(spark, topic), table, str(tmp_path / "one"), available_now=True).awaitTermination()
    # Another run reads the topic from its start and finds everything stored.
    stream_jobs.start_log_merge(table_stream(spark, topic), table, str(tmp_path / "two"), available_now=True).awaitTermination()
    rows = spark.read.schema(schemas.CLICK_LOG).parquet(table).collect()
    assert sorted((r.partition_no, r.msg_id) for r in rows) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 3)]


def test_late_report_compares_within_a_partition(spark, tmp_path):
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for part in (FIRST, SECOND):
        spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(topic)
        stream_jobs.start_late_report(table_stream(spark, topic), out, available_now=True).awaitTermination()
    late = spark.read.parquet(out + "/late").collect()
    assert sorted((r.partition_no, r.msg_id, r.lag_seconds) for r in late) == [(0, 1, 601), (1, 3, 660)]


def test_lines_are_split_once_however_times_are_filtered(spark):
    schema = "msg_id BIGINT, topic STRING, partition_no INT, arrival_ts TIMESTAMP, value STRING"
    times = stream_jobs.message_times(spark.createDataFrame(FIRST, schema))
    assert {(r.partition_no, r.msg_id): r.event_ts for r in times.collect()}[1, 2] is None
    plan = times.where("event_ts IS NOT NULL").groupBy("partition_no").agg({"event_ts": "max"})
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
