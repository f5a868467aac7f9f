"""Loading, storing and exporting jobs: reference SQL plus the steps each
job promises (appends, quarantines, snapshots, kept files)."""

import os

import pytest

from shoplens import schemas
from shoplens.operators import lookup as lookup_ops
from shoplens.plans import table_jobs
from shoplens.sources import catalog, text
from shoplens.sources.tables import read_table

WITH_SQL = [
    "parse_click_lines",
    "ingest_click_log",
    "ingest_ip_lookup",
    "load_partitioned_clicks",
    "export_flat_clicks",
    "read_flat_click_lines",
    "dedupe_click_log",
]


def test_second_load_appends_and_quarantines(spark, tmp_path):
    lines = spark.createDataFrame(
        [
            ("2024-01-01\t00:00:05\th\tGET\t1.1.1.1\thttp://x.com/?p=a\t30\tsearch\tmobile",),
            ("2024-01-01\t00:00:05\th\tGET\t1.1.1.2\thttp://x.com/?p=a\t12s\tsearch\tmobile\r",),
            ("2024-01-01\t00:00:05\th\tGET",),
            ("   ",),
        ],
        "value string",
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS ingest_t LOCATION '{tmp_path}/wh'")
    table_jobs.ingest_click_lines(lines, "ingest_t.clicks", "ingest_t.bad")
    table_jobs.ingest_click_lines(lines, "ingest_t.clicks", "ingest_t.bad")
    assert spark.table("ingest_t.clicks").count() == 6
    reasons = sorted(r.reason for r in spark.table("ingest_t.bad").collect())
    assert reasons == ["field_count", "field_count", "time_spent", "time_spent"]
    assert spark.table("ingest_t.clicks").schema == schemas.CLICKS


def test_lookup_csv_with_crlf(spark, tmp_path):
    path = tmp_path / "lookup.csv"
    # Made-up lookup lines with Windows line ends and padded fields.
    path.write_bytes(b"198.51.100.1,UK,A1,Northtown,51.5,-0.1\r\n198.51.100.2, uk ,,South,unknown,\r\n")
    rows = text.read_ip_lookup(spark, str(path)).collect()
    assert rows[0].approx_lng == "-0.1"
    assert rows[1].country == "uk" and rows[1].state is None and rows[1].approx_lng is None
    assert rows[1].approx_lat == "unknown"


def test_external_table_survives_drop(spark, tmp_path, sf_dir):
    clicks = read_table(spark, sf_dir, "webclicks")
    loc = str(tmp_path / "ext")
    df = table_jobs.store_partitioned(clicks, "ext_clicks", loc, table_jobs.CLICK_PARTITIONS)
    n = df.count()
    assert df.columns[-2:] == ["device_type", "redirected_from"]
    assert any(p.startswith("device_type=") for p in os.listdir(loc))
    spark.sql("DROP TABLE ext_clicks")
    assert os.path.isdir(loc)
    catalog.create_external_click_table(spark, "ext_clicks", loc, table_jobs.CLICK_PARTITIONS)
    catalog.recover_partitions(spark, "ext_clicks")
    assert spark.table("ext_clicks").count() == n
    spark.sql("DROP TABLE ext_clicks")


def test_upsert_against_brute_force(spark, sf_dir):
    current = read_table(spark, sf_dir, "ip_lookup")
    loads = read_table(spark, sf_dir, "ip_lookup_loads")
    merged = {(r.ip, r.country): r for r in lookup_ops.upsert_by_key(current, loads).collect()}
    again = {(r.ip, r.country): r for r in lookup_ops.upsert_by_key(current, loads).collect()}
    assert merged == again

    def clean(v):
        if v is None:
            return None
        v = v.strip(" \r")
        return v or None

    latest, present = {}, {}
    for r in loads.collect():
        key = (clean(r.ip), clean(r.country))
        if None in key:
            continue
        if key not in latest or (r.loaded_at, r.change_id) > latest[key][0]:
            latest[key] = ((r.loaded_at, r.change_id), tuple(clean(getattr(r, c)) for c in lookup_ops.VALUES))
    for r in current.collect():
        key = (clean(r.ip), clean(r.country))
        if None not in key:
            present.setdefault(key, set()).add(tuple(clean(getattr(r, c)) for c in lookup_ops.VALUES))
    assert set(merged) == set(latest) | set(present)
    for key, row in merged.items():
        values = tuple(getattr(row, c) for c in lookup_ops.VALUES)
        if key in latest:
            assert values == latest[key][1]
        else:
            assert values in present[key]


def test_upsert_keeps_previous_snapshot(spark, sf_dir):
    out = table_jobs.upsert_ip_lookup(spark, sf_dir)
    files = out.inputFiles()
    assert files and "snapshot=000001" in files[0]
    base = files[0].split("snapshot=000001")[0]
    assert spark.read.parquet(base + "snapshot=000000").count() == read_table(spark, sf_dir, "ip_lookup").count()


def test_create_load_and_sql(spark, tmp_path, sf_dir):
    clicks_t, lookup_t = catalog.create_tables(spark, "shop_t", str(tmp_path / "db"))
    lookup = read_table(spark, sf_dir, "ip_lookup")
    catalog.load_table(text.clean_lookup(lookup), lookup_t)
    catalog.load_table(text.clean_lookup(lookup), lookup_t)
    assert catalog.scan_table(spark, lookup_t).count() == 2 * lookup.count()
    out = catalog.run_sql(spark, "SELECT count(*) AS n FROM LookupView", lookupview=lookup)
    assert out.collect()[0].n == lookup.count()


def test_failfast_stops_on_malformed_line(spark):
    # Made-up lines: one well formed, one with a non-numeric time.
    good = "2024-01-01\t00:00:05\th\tGET\t1.1.1.1\thttp://x.com/?p=a\t30\tsearch\tmobile"
    bad = "2024-01-01\t00:00:05\th\tGET\t1.1.1.2\thttp://x.com/?p=a\tn/a\tsearch\tmobile"
    ok = spark.createDataFrame([(good,)], "value string")
    assert text.parse_click_lines(ok, mode="FAILFAST").count() == 1
    with pytest.raises(Exception):
        text.parse_click_lines(spark.createDataFrame([(good,), (bad,)], "value string"), mode="FAILFAST").collect()


def test_click_files_are_read_with_their_types(spark, tmp_path):
    # Made-up lines: a full one with spaces and a carriage return, a short one, a blank one.
    full = "2026-03-02\t10:00:00\th\tGET\t192.0.2.1 \thttp://a.com/?p=x\t12\t\tmobile\r"
    (tmp_path / "clicks.txt").write_bytes(f"{full}\n2026-03-02\t1\n\n".encode())
    df = text.read_clicks(spark, str(tmp_path))
    assert df.schema == schemas.CLICKS
    assert sorted(map(tuple, df.collect())) == [
        ("2026-03-02", "1", None, None, None, None, None, None, None),
        ("2026-03-02", "10:00:00", "h", "GET", "192.0.2.1", "http://a.com/?p=x", 12, None, "mobile"),
    ]


def test_flat_click_files_are_read_with_and_without_parentheses(spark, tmp_path):
    # Made-up lines in the form of a saved export.
    fields = ["2026-03-02", "10:00:00", "h", "GET", "192.0.2.1", "example", "eyewear", "sun", "7", "r", "mobile"]
    lines = ["(" + ",".join(fields) + ")", ",".join(fields), "(" + ",".join(fields)]
    (tmp_path / "part-0").write_text("\n".join(lines) + "\n")
    rows = text.read_flat_clicks(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in rows] == [tuple(fields)] * 3


def test_equal_clicks_are_dealt_to_one_small_partition(spark):
    # Made-up clicks: each of 2,000 twice, all read by one task.
    row = "'2024-01-01' access_date, '10:00:00' access_time, 'h' host_ip, 'GET' cs_method, string(id % 2000) customer_ip"
    clicks = spark.range(0, 4000, 1, 1).selectExpr(*row.split(", "), "string(null) url", "1 time_spent", "'r' redirected_from", "'d' device_type")
    dealt = table_jobs.deal_clicks(clicks, rows=100).selectExpr("spark_partition_id() part", "customer_ip")
    assert dealt.groupBy("customer_ip").agg({"part": "max"}).join(dealt, "customer_ip").where("part != `max(part)`").count() == 0
    assert max(r["count"] for r in dealt.groupBy("part").count().collect()) < 300
