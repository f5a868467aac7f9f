"""A made-up log where one user holds a third of the clicks and one
product another third. Broadcast joins are switched off and the skew
thresholds lowered, so the sort-merge joins and adaptive skew splitting
run; results must equal a pandas brute force."""

import numpy as np
import pandas as pd
import pytest

from shoplens import schemas
from shoplens.operators import ranking, reports

N = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    users = np.where(rng.random(N) < 1 / 3, "10.9.9.9", [f"10.0.{i % 50}.{i % 200}" for i in range(N)])
    products = np.where(rng.random(N) < 1 / 3, "eyewear", [f"p{i}" for i in rng.integers(0, 300, N)])
    rows = [
        ("2026-03-02", f"{i % 24:02d}:{i % 60:02d}:{(i * 7) % 60:02d}", "192.0.2.1", "GET", u,
         f"http://www.example.com/?product={p}&type=t{i % 5}", int(t), "search", "mobile" if i % 3 else "tablet")
        for i, (u, p, t) in enumerate(zip(users, products, rng.integers(0, 500, N)))
    ]
    clicks = spark.createDataFrame(rows, schemas.CLICKS).repartition(16)
    lookup_rows = [(f"10.0.{a}.{b}", ["UK", "USA", "IND"][(a + b) % 3], "s", "c", "0", "0")
                   for a in range(50) for b in range(200)]
    lookup_rows += [("10.9.9.9", "UK", "s", "c", "0", "0"), ("10.9.9.9", "USA", "s", "c", "0", "0")]
    lookup = spark.createDataFrame(lookup_rows, schemas.LOOKUP)
    pdf = pd.DataFrame(rows, columns=schemas.CLICK_FIELDS)
    plk = pd.DataFrame(lookup_rows, columns=schemas.LOOKUP_FIELDS)
    return clicks, lookup, pdf, plk


@pytest.fixture()
def no_broadcast(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_time_per_user_country(skewed, no_broadcast):
    clicks, lookup, pdf, plk = skewed
    got = {(r.customer_ip, r.country): r.total_time for r in reports.time_per_user_country(clicks, lookup).collect()}
    totals = pdf.groupby("customer_ip")["time_spent"].sum()
    pairs = plk[["ip", "country"]].drop_duplicates()
    want = {(ip, c): int(totals[ip]) for ip, c in pairs.itertuples(index=False) if ip in totals.index}
    assert got == want


def test_join_rows(skewed, no_broadcast):
    clicks, lookup, pdf, plk = skewed
    want = len(pdf.merge(plk, left_on="customer_ip", right_on="ip"))
    assert reports.join_country(clicks, lookup).count() == want


def test_top_product_and_top_users(skewed, no_broadcast):
    clicks, _, pdf, _ = skewed
    pdf = pdf.assign(product=pdf.url.str.extract(r"\?product=([^&#]*)")[0])
    counts = pdf.groupby(["customer_ip", "product"]).size().reset_index(name="n")
    best = counts.sort_values(["customer_ip", "n", "product"], ascending=[True, False, True]).groupby("customer_ip").head(1)
    want = {(r.customer_ip, r.product, r.n) for r in best.itertuples()}
    got = {(r.customer_ip, r.product, r.n_clicks) for r in reports.top_product_per_user(clicks).collect()}
    assert got == want
    top = ranking.top_time_users(clicks, k=3).collect()
    sums = pdf.groupby("customer_ip")["time_spent"].sum().reset_index()
    sums = sums.sort_values(["time_spent", "customer_ip"], ascending=[False, True]).head(3)
    assert [(r.customer_ip, r.total_time) for r in top] == list(zip(sums.customer_ip, sums.time_spent))


def test_dedupe_counts(skewed):
    clicks, _, pdf, _ = skewed
    doubled = clicks.unionByName(clicks)
    out = reports.dedupe_clicks(doubled)
    assert out.agg({"copies": "sum"}).collect()[0][0] == 2 * N
    assert out.count() == len(pdf.drop_duplicates())
