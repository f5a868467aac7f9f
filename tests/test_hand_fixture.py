"""A small hand-made click log and lookup with known answers: ties, case
variants, an unmatched user, a repeated lookup IP and crowded windows.
All rows are made up for the test."""

import datetime as dt

import pytest

from shoplens import schemas
from shoplens.operators import lookup as lookup_ops
from shoplens.operators import ranking, reports
from shoplens.plans import stream_jobs
from shoplens.streaming import aggregates as agg
from shoplens.streaming import sinks
from shoplens.streaming.sources import messages, table_stream

# access_time, customer_ip, product, type, time_spent, redirected_from, device_type
CLICKS = [
    ("00:00:05", "198.51.100.1", "eyewear", "sun", 30, "search", "mobile"),
    ("00:00:10", "198.51.100.2", "footwear", "boots", 50, "social", "desktop"),
    ("00:00:29", "198.51.100.1", "eyewear", "reading", 20, "direct", "mobile"),
    ("00:00:30", "198.51.100.3", "eyewear", "sun", 5, "search", "tablet"),
    ("00:00:45", "198.51.100.4", "Eyewear", "sun", 5, "email", "mobile"),
    ("00:01:00", "198.51.100.9", "watches", "analog", 40, "direct", "desktop"),
]

LOOKUP = [
    ("198.51.100.1", "UK", "A1", "Northtown", "51.5", "-0.1"),
    ("198.51.100.2", "UK", "A2", "South Bay Town", "50.9", "-1.4"),
    ("198.51.100.3", "USA", "NY", "Eastville", "40.7", "-74.0"),
    ("198.51.100.4", "IND", "07", "Westpur", "28.6", "77.2"),
    ("198.51.100.5", "IND", "32", "Southpur", "9.9", "76.3"),
    ("198.51.100.1", "UK", "A1", "Newtown", "52.5", "-3.3"),
]


def _line(t, ip, product, ptype, spent, ref, device):
    url = f"http://www.example.com/?product={product}&type={ptype}"
    return "\t".join(["2024-01-01", t, "192.0.2.1", "GET", ip, url, str(spent), ref, device])


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [
        ("2024-01-01", t, "192.0.2.1", "GET", ip, f"http://www.example.com/?product={p}&type={ty}", s, r, d)
        for t, ip, p, ty, s, r, d in CLICKS
    ]
    return spark.createDataFrame(rows, schemas.CLICKS)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame(LOOKUP, schemas.LOOKUP)


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_join_and_country_counts(clicks, lookup):
    assert reports.join_country(clicks, lookup).count() == 7
    assert dict(_pairs(reports.users_per_country(lookup), "country", "n_users")) == {"UK": 3, "USA": 1, "IND": 2}
    assert dict(_pairs(reports.distinct_users_per_country(lookup), "country", "n_users")) == {
        "UK": 2,
        "USA": 1,
        "IND": 2,
    }


def test_product_counts(clicks):
    assert _pairs(reports.product_searches(clicks), "product", "n_searches") == [("eyewear", 3)]
    assert _pairs(reports.product_searchers(clicks), "product", "n_users") == [("eyewear", 2)]
    assert reports.product_searches(clicks, "shoes").count() == 0


def test_user_totals(clicks, lookup):
    totals = dict(_pairs(reports.time_per_user(clicks), "customer_ip", "total_time"))
    assert totals == {"198.51.100.1": 50, "198.51.100.2": 50, "198.51.100.3": 5, "198.51.100.4": 5, "198.51.100.9": 40}
    assert _pairs(reports.time_per_user_country(clicks, lookup), "customer_ip", "country", "total_time") == [
        ("198.51.100.1", "UK", 50),
        ("198.51.100.2", "UK", 50),
        ("198.51.100.3", "USA", 5),
        ("198.51.100.4", "IND", 5),
    ]
    assert _pairs(ranking.max_time_user(clicks), "customer_ip", "max_time") == [("198.51.100.1", 50)]
    assert _pairs(ranking.min_time_user(clicks), "customer_ip", "min_time") == [("198.51.100.3", 5)]


def test_empty_input(spark):
    empty = spark.createDataFrame([], schemas.CLICKS)
    assert ranking.max_time_user(empty).count() == 0
    assert ranking.top_time_users(empty).count() == 0
    assert reports.product_searches(empty).count() == 0


def test_upsert_later_line_wins(spark, lookup):
    loads = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), *row) for i, row in enumerate(LOOKUP)],
        "change_id BIGINT, loaded_at TIMESTAMP, ip STRING, country STRING, state STRING, city STRING, "
        "approx_lat STRING, approx_lng STRING",
    )
    empty = spark.createDataFrame([], schemas.LOOKUP)
    merged = {(r.ip, r.country): r for r in lookup_ops.upsert_by_key(empty, loads).collect()}
    assert len(merged) == 5
    assert merged[("198.51.100.1", "UK")].city == "Newtown"


def _windows(df, value_col, *keys):
    out = {}
    for r in df.collect():
        start = int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()) - 1704067200
        out[(start, *[r[k] for k in keys])] = r[value_col]
    return out


def test_running_and_windowed_reports(clicks):
    assert dict(_pairs(agg.running_product_searches(clicks), "product", "n_searches")) == {
        "eyewear": 3,
        "Eyewear": 1,
        "footwear": 1,
        "watches": 1,
    }
    assert dict(_pairs(agg.running_device_time(clicks), "device_type", "total_time")) == {
        "desktop": 90,
        "mobile": 55,
        "tablet": 5,
    }
    assert _windows(agg.sliding_device_time(clicks), "total_time", "device_type") == {
        (-30, "desktop"): 50, (-30, "mobile"): 50,
        (0, "desktop"): 50, (0, "mobile"): 55, (0, "tablet"): 5,
        (30, "desktop"): 40, (30, "mobile"): 5, (30, "tablet"): 5,
        (60, "desktop"): 40,
    }
    assert _windows(agg.tumbling_product_searches(clicks), "n_searches", "product") == {
        (0, "eyewear"): 2, (0, "footwear"): 1, (30, "Eyewear"): 1, (30, "eyewear"): 1, (60, "watches"): 1,
    }
    assert _windows(agg.tumbling_device_hits(clicks), "n_hits", "device_type") == {
        (0, "mobile"): 1, (10, "desktop"): 1, (20, "mobile"): 1, (30, "tablet"): 1, (40, "mobile"): 1, (60, "desktop"): 1,
    }
    assert _windows(agg.sliding_total_hits(clicks), "n_hits") == {(-30,): 3, (0,): 5, (30,): 3, (60,): 1}


def test_stream_replay_with_late_row(spark, tmp_path):
    """The same answers through a real stream, in two batches, where the
    second batch holds a row older than everything before it."""
    lines = [_line(*c) for c in CLICKS]
    late = _line("00:00:01", "198.51.100.2", "bags", "tote", 7, "email", "tablet")
    src = tmp_path / "src"
    out = str(tmp_path / "out")
    first = spark.createDataFrame([(i, "t", 0, None, v) for i, v in enumerate(lines)], schemas.MESSAGES)
    first.coalesce(1).write.parquet(str(src / "a"))
    second = spark.createDataFrame([(100, "t", 0, None, late)], schemas.MESSAGES)

    q = stream_jobs.start_aggregate(
        messages(table_stream(spark, str(src / "*"))), out, agg.tumbling_device_hits, available_now=True
    )
    q.awaitTermination()
    second.coalesce(1).write.parquet(str(src / "b"))
    q = stream_jobs.start_aggregate(
        messages(table_stream(spark, str(src / "*"))), out, agg.tumbling_device_hits, available_now=True
    )
    q.awaitTermination()
    got = _windows(
        sinks.read_report(spark, out + "/report", ["window_start", "window_end", "device_type"]), "n_hits", "device_type"
    )
    assert got[(0, "mobile")] == 1 and got[(0, "tablet")] == 1 and len(got) == 7
