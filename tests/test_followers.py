"""Live reports on what users do next, in one batch, in many, and over restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from shoplens import schemas
from shoplens.plans import stream_jobs
from shoplens.streaming import followers, sinks
from shoplens.streaming.sources import table_stream
from tests.conftest import data_root
from tests.oracle import assert_same_rows, reference_sql

STARTS = {"abandoned_searches": stream_jobs.start_abandoned_searches, "device_switches": stream_jobs.start_device_switches}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", STARTS)
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    assert_same_rows(getattr(stream_jobs, name)(spark, path), path, reference_sql(name))


@pytest.mark.parametrize("name", STARTS)
def test_batches_and_a_restart_change_nothing(spark, sf_dir, tmp_path, name):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf_dir, "click_stream.parquet")).sort_by([("arrival_ts", "ascending"), ("msg_id", "ascending")])
    step = -(-table.num_rows // 5)
    reports = []
    for i in range(5):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
        if i % 2 == 0:
            stream = table_stream(spark, src, max_files_per_trigger=1)
            STARTS[name](stream, out, available_now=True).awaitTermination()
            reports.append(sinks.read_report(spark, out + "/report", ["msg_id"], "append").count())
    # Results come while the feed runs, not at its end.
    assert 0 < reports[0] < reports[1] < reports[2]
    assert_same_rows(sinks.read_report(spark, out + "/report", ["msg_id"], "append"), sf_dir, reference_sql(name))


def test_what_ends_a_wait(spark, tmp_path):
    base = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)

    def message(msg_id, minutes, user, product="a", device="mobile"):
        url = f"http://www.example.com/?p={product}" if product else "http://www.example.com/"
        line = "\t".join(["2026-03-05", "00:00:00", "h", "GET", user, url, "1", "r", device])
        return (msg_id, "t", 0, base + dt.timedelta(minutes=minutes), line)

    # Made-up messages.
    rows = [
        message(1, 0, "exactly"), message(2, 30, "exactly", product=None, device="Mobile"),
        message(3, 0, "later"), message(4, 30.01, "later", device="tablet"),
        message(5, 1, "tie"), message(6, 1, "tie", device="tablet"), message(7, 2, "tie", device="unknown"), message(8, 11, "tie"),
        message(9, 1, ""), message(10, 1, " "),
        # A blank message has no user, but shows that its time has come.
        (11, "t", 0, base + dt.timedelta(minutes=42), " "),
    ]
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(src)
    for name, start in STARTS.items():
        start(table_stream(spark, src), str(tmp_path / name), available_now=True).awaitTermination()
    found = {n: sinks.read_report(spark, f"{tmp_path}/{n}/report", ["msg_id"], "append").collect() for n in STARTS}
    assert sorted((r.msg_id, r.customer_ip, r["product"]) for r in found["abandoned_searches"]) == [(3, "later", "a"), (8, "tie", "a")]
    assert sorted((r.msg_id, r.from_device, r.to_device) for r in found["device_switches"]) == [(6, "mobile", "tablet"), (8, "tablet", "mobile")]


@pytest.mark.parametrize("report", [followers.abandoned_searches, followers.device_switches])
def test_users_are_followed_without_a_python_call_for_each(spark, sf_dir, tmp_path, capsys, report):
    report(spark.read.parquet(os.path.join(sf_dir, "click_stream.parquet")), 0, str(tmp_path), 600).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Pandas" not in plan and "Python" not in plan


def test_one_large_file_keeps_all_cores_busy(spark, sf_dir, tmp_path):
    seen = []
    stream = table_stream(spark, os.path.join(sf_dir, "click_stream.parquet"))
    sinks.start_batches(stream, lambda batch, _: seen.append(batch.rdd.getNumPartitions()), str(tmp_path), "1 second", True).awaitTermination()
    assert seen and min(seen) >= spark.sparkContext.defaultParallelism
