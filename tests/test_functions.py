"""Column expressions on hand-picked values, edge cases included."""

import pytest
from pyspark.sql import functions as F

from shoplens.functions.clicks import event_time, int_or_null, user_key
from shoplens.functions.urls import url_domain, url_product, url_product_type, url_tokens

URLS = [
    ("http://www.example.com/?product=x&type=y", "example", "x", "y",
     ["http:", "", "example", "", "product", "x", "type", "y"]),
    ("https://m.example.com/?item=Eyewear&cat=sun#reviews", "m.example", "Eyewear", "sun", None),
    ("http://www.example.net/?type=boots&product=footwear", "example.net", "boots", "footwear", None),
    ("http://www.example.com/", "example", None, None, ["http:", "", "example", "/"]),
    ("http://www.example.com/?product=a&product=b", "example", "a", "b", None),
    ("http://www.example.com/?product=watches", "example", "watches", None, None),
    ("http://www.example.com/#top?product=x", "example", None, None, None),
    ("=&", None, None, None, []),
]


@pytest.mark.parametrize("url,domain,product,ptype,tokens", URLS)
def test_url_parts(spark, url, domain, product, ptype, tokens):
    row = spark.createDataFrame([(url,)], "url string").select(
        url_domain("url").alias("d"), url_product("url").alias("p"),
        url_product_type("url").alias("t"), url_tokens("url").alias("k"),
    ).collect()[0]
    assert (row.d, row.p, row.t) == (domain, product, ptype)
    if tokens is not None:
        assert row.k == tokens


def test_event_time_validity(spark):
    import datetime as dt

    def utc(text):
        return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())

    rows = [
        ("2026-03-02", "00:01:02", utc("2026-03-02 00:01:02")),
        ("2026-03-02", "24:00:00", None),
        ("2026-03-02", "9:5:3", None),
        ("2026-02-30", "10:00:00", None),
        ("2026-03-02", "23:59:60", None),
        (None, "10:00:00", None),
        ("2026-03-02", "", None),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        # A session zone with a half-hour offset must not shift the result.
        got = spark.createDataFrame(rows, "d string, t string, want long").select(
            F.unix_seconds(event_time("d", "t")).alias("g"), "want"
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r in got:
        assert r.g == r.want


def test_integers_and_users(spark):
    df = spark.createDataFrame(
        [("45",), (" 45",), ("+7",), ("-1",), ("12s",), ("1e3",), ("n/a",), ("2147483648",), ("",)], "v string"
    )
    got = [r.i for r in df.select(int_or_null(F.trim("v")).alias("i")).collect()]
    assert got == [45, 45, 7, -1, None, None, None, None, None]
    users = spark.createDataFrame([(" 10.0.0.7 ",), ("  ",), (None,)], "customer_ip string")
    assert [r.u for r in users.select(user_key().alias("u")).collect()] == ["10.0.0.7", None, None]
