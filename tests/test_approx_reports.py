"""Approximate reports checked against exact answers within their bounds."""

from collections import Counter

from pyspark.sql import functions as F

from shoplens.functions.clicks import click_date, trimmed, user_key
from shoplens.functions.urls import url_product
from shoplens.operators import approx
from shoplens.operators.reports import ip_countries
from shoplens.plans import click_reports


def _within(approx_rows, exact_rows, key):
    got = {tuple(getattr(r, k) for k in key): r.n_users for r in approx_rows}
    want = {tuple(getattr(r, k) for k in key): r.exact for r in exact_rows}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= -(-v * 5 // 100), (k, got[k], v)


def test_distinct_users_per_country(spark, sf_dir):
    clicks = spark.read.parquet(f"{sf_dir}/webclicks.parquet")
    lookup = spark.read.parquet(f"{sf_dir}/ip_lookup.parquet")
    pairs = ip_countries(lookup).withColumnRenamed("ip", "u")
    exact = (
        clicks.select(user_key().alias("u")).where("u IS NOT NULL").join(pairs, "u")
        .groupBy("country").agg(F.count_distinct("u").alias("exact")).collect()
    )
    _within(click_reports.approx_distinct_users_per_country(spark, sf_dir).collect(), exact, ["country"])


def test_product_searchers_and_daily_users(spark, sf_dir):
    clicks = spark.read.parquet(f"{sf_dir}/webclicks.parquet").withColumn("u", user_key()).where("u IS NOT NULL")
    exact_p = (
        clicks.select(url_product("url").alias("product"), "u").where("product IS NOT NULL")
        .groupBy("product").agg(F.count_distinct("u").alias("exact")).collect()
    )
    _within(click_reports.approx_product_searchers(spark, sf_dir).collect(), exact_p, ["product"])
    exact_d = (
        clicks.select(click_date("access_date").alias("access_date"), "u").where("access_date IS NOT NULL")
        .groupBy("access_date").agg(F.count_distinct("u").alias("exact")).collect()
    )
    _within(click_reports.approx_daily_active_users(spark, sf_dir).collect(), exact_d, ["access_date"])


def test_quantile_ranks(spark, sf_dir):
    clicks = spark.read.parquet(f"{sf_dir}/webclicks.parquet")
    values = {}
    for r in clicks.select(trimmed("device_type").alias("d"), "time_spent").where("time_spent IS NOT NULL").collect():
        values.setdefault(r.d, []).append(r.time_spent)
    rows = click_reports.approx_time_quantiles_per_device(spark, sf_dir).collect()
    assert {r.device_type for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.device_type])
        n = len(vs)
        assert r.n_values == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in vs if x < v)
            hi = sum(1 for x in vs if x <= v)
            assert v in vs
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.device_type, q, v, lo, hi, n)


def test_top_products_bounds(spark, sf_dir):
    clicks = spark.read.parquet(f"{sf_dir}/webclicks.parquet")
    products = [r.p for r in clicks.select(url_product("url").alias("p")).where("p IS NOT NULL").collect()]
    exact = Counter(products)
    n = len(products)
    rows = {r.product: r for r in click_reports.approx_top_products(spark, sf_dir).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in rows
    for p, r in rows.items():
        assert exact[p] >= 0.009 * n
        assert exact[p] - 0.001 * n <= r.n_searches <= exact[p]
        assert abs(r.share - r.n_searches / n) < 1e-12


def test_heavy_hitters_small_k_bound(spark):
    # Skewed made-up values: one hot item holding a third of the rows.
    vals = ["hot"] * 3000 + [f"v{i % 400}" for i in range(6000)]
    df = spark.createDataFrame([(v,) for v in vals], "item string").repartition(7)
    est, total = approx.heavy_hitters(df, "item", k=20)
    assert total == len(vals)
    exact = Counter(vals)
    for r in est.collect():
        assert exact[r.item] - total / 21 <= r.n <= exact[r.item]
    assert "hot" in {r.item for r in est.collect()}
