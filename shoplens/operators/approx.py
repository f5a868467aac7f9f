"""Approximate reports for very large click logs.

- Distinct users: HyperLogLog++ sketches (``approx_count_distinct``). Each
  task keeps one small sketch per group and only sketches are shuffled.
- Quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna summaries),
  whose rank error is at most n / accuracy.
- Heavy hitters: a Misra-Gries summary of at most k counters. Every task
  summarises its rows in one pass with bounded memory; summaries are
  merged by adding counts and subtracting the (k+1)-th largest count
  (the summaries are mergeable, so the error bound survives merging).
  Counts never exceed the truth and fall short by at most N / (k + 1).
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.clicks import click_date, trimmed, user_key
from shoplens.functions.urls import url_product
from shoplens.operators.reports import ip_countries
from shoplens.session import shared_dir

# Relative standard deviation of the distinct-count sketches: about 1%
# typical error, exact for small groups.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def _users(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("_user", user_key()).where(F.col("_user").isNotNull())


def approx_distinct_users_per_country(clicks: DataFrame, lookup: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog count of clicking users per lookup country.

    Users are made distinct before the join, so their clicks do not pass through it.
    """
    pairs = ip_countries(lookup).withColumnRenamed("ip", "_user")
    return (
        _users(clicks)
        .select("_user")
        .distinct()
        .join(pairs, "_user", "inner")
        .groupBy("country")
        .agg(F.approx_count_distinct("_user", rsd).alias("n_users"))
    )


def approx_product_searchers(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog count of users per product."""
    return (
        _users(clicks)
        .select(url_product("url").alias("product"), "_user")
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.approx_count_distinct("_user", rsd).alias("n_users"))
    )


def approx_daily_active_users(clicks: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog count of users per valid day."""
    return (
        _users(clicks)
        .select(click_date("access_date").alias("access_date"), "_user")
        .where(F.col("access_date").isNotNull())
        .groupBy("access_date")
        .agg(F.approx_count_distinct("_user", rsd).alias("n_users"))
    )


def approx_time_quantiles_per_device(clicks: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quantiles of time spent per device."""
    q = F.percentile_approx("time_spent", [0.5, 0.9, 0.99], accuracy)
    return (
        clicks.select(trimmed("device_type").alias("device_type"), "time_spent")
        .where(F.col("time_spent").isNotNull())
        .groupBy("device_type")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "device_type",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


# -- heavy hitters ---------------------------------------------------------------------

_SUMMARY = T.StructType([T.StructField("item", T.StringType()), T.StructField("n", T.LongType())])


def _prune(counts: Counter, k: int) -> Counter:
    """Keep at most k counters: subtract the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return Counter({item: n - cut for item, n in counts.items() if n > cut})


def _summarise(column: str, k: int):
    def run(batches):
        summary, total = Counter(), 0
        for rb in batches:
            values = rb.column(column)
            total += len(values)
            vc = pc.value_counts(values)
            summary.update(dict(zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist())))
            summary = _prune(summary, k)
        items = list(summary)
        # A null item carries the number of rows the task summarised.
        yield pa.RecordBatch.from_arrays(
            [pa.array(items + [None], pa.string()), pa.array([summary[i] for i in items] + [total], pa.int64())],
            names=["item", "n"],
        )

    return run


def heavy_hitters(values: DataFrame, column: str, k: int = 1000) -> tuple[DataFrame, int]:
    """Misra-Gries estimates of the most frequent non-null values.

    Returns (item, n) rows with n within N / (k + 1) below the true count,
    and N, the number of values summarised. The merged summaries (at most
    k rows per task) are checkpointed to the shared folder, so the total,
    the cut and the result read them once computed.
    """
    shared_dir(values.sparkSession)
    col = values.select(F.col(column).cast("string").alias("item")).where(F.col("item").isNotNull())
    summaries = col.mapInArrow(_summarise("item", k), _SUMMARY)
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n")).checkpoint()
    total_row = merged.where(F.col("item").isNull()).collect()
    total = int(total_row[0].n) if total_row else 0
    counters = merged.where(F.col("item").isNotNull())
    top = counters.orderBy(F.col("n").desc()).limit(k + 1).collect()
    cut = int(top[k].n) if len(top) > k else 0
    kept = counters.where(F.col("n") > cut).select("item", (F.col("n") - F.lit(cut)).alias("n"))
    return kept, total


def approx_top_products(clicks: DataFrame, k: int = 1000, min_share_permille: int = 9) -> DataFrame:
    """Products with at least 1% of the clicks that have a product.

    With k = 1000 counters an estimate is at most N / 1001 below the truth,
    so every product with a 1% share has an estimate of at least 0.9%;
    all products estimated at 0.9% or more are returned.
    """
    products = clicks.select(url_product("url").alias("product"))
    est, total = heavy_hitters(products, "product", k)
    return (
        est.where(F.col("n") * 1000 >= F.lit(min_share_permille) * F.lit(total))
        .select(
            F.col("item").alias("product"),
            F.col("n").alias("n_searches"),
            (F.col("n") / F.lit(total)).alias("share"),
        )
    )
