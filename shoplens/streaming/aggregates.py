"""Running and windowed click aggregates for streams (and tables).

Each function takes parsed clicks (see ``clicks_from_messages``) and
returns an aggregate. Windows are half-open, aligned to the epoch and
named by their start and end; a row falls in size/slide windows.

No watermark is set by default, so late rows are never dropped and the
final result equals the batch answer; state then grows with the number of
windows seen. Pass ``watermark`` (such as '20 minutes') to bound state in
long-running jobs, accepting that rows later than that are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clicks import event_time, user_key
from shoplens.functions.urls import url_product
from shoplens.operators.reports import ip_countries
from shoplens.sources.text import parse_click_lines

# Relative standard deviation of the approximate distinct counts. At 1%
# the usual error is about 1% and counts up to a few hundred are exact.
APPROX_RSD = 0.01


def clicks_from_messages(messages: DataFrame) -> DataFrame:
    """Parse message values into typed clicks, keeping msg_id."""
    return parse_click_lines(messages, "value", keep=["msg_id"])


def _sum_time() -> Column:
    return F.sum(F.col("time_spent").cast("bigint"))


def _with_event_time(clicks: DataFrame, watermark: str | None) -> DataFrame:
    df = clicks.withColumn("event_ts", event_time("access_date", "access_time")).where(
        F.col("event_ts").isNotNull()
    )
    return df.withWatermark("event_ts", watermark) if watermark else df


def _window_cols() -> list:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def running_product_searches(clicks: DataFrame) -> DataFrame:
    """Clicks per product since the start."""
    return (
        clicks.select(url_product("url").alias("product"))
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("n_searches"))
    )


def running_device_time(clicks: DataFrame) -> DataFrame:
    """Time spent per device type (as stored) since the start."""
    return clicks.groupBy("device_type").agg(_sum_time().alias("total_time"))


def running_user_time(clicks: DataFrame) -> DataFrame:
    """Time spent per trimmed user since the start."""
    return (
        clicks.select(user_key().alias("customer_ip"), "time_spent")
        .where(F.col("customer_ip").isNotNull())
        .groupBy("customer_ip")
        .agg(_sum_time().alias("total_time"))
    )


def country_time(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicks and time per lookup country, for one batch of clicks.

    Each click counts once under every distinct country of its IP. Clicks are
    summed per user before the join, so a user with very many clicks is one row.
    """
    users = (
        clicks.select(user_key().alias("ip"), "time_spent")
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n_clicks"), _sum_time().alias("total_time"))
    )
    joined = users.join(ip_countries(lookup), "ip", "inner")
    return joined.groupBy("country").agg(F.sum("n_clicks").alias("n_clicks"), F.sum("total_time").alias("total_time"))


def sliding_device_time(
    clicks: DataFrame, size: str = "60 seconds", slide: str = "30 seconds", watermark: str | None = None
) -> DataFrame:
    """Time per device type over the last ``size``, every ``slide``."""
    return (
        _with_event_time(clicks, watermark)
        .groupBy(F.window("event_ts", size, slide), "device_type")
        .agg(_sum_time().alias("total_time"))
        .select(*_window_cols(), "device_type", "total_time")
    )


def tumbling_product_searches(clicks: DataFrame, size: str = "30 seconds", watermark: str | None = None) -> DataFrame:
    """Clicks per product in each ``size`` window of event time."""
    return (
        _with_event_time(clicks, watermark)
        .withColumn("product", url_product("url"))
        .where(F.col("product").isNotNull())
        .groupBy(F.window("event_ts", size), "product")
        .agg(F.count(F.lit(1)).alias("n_searches"))
        .select(*_window_cols(), "product", "n_searches")
    )


def tumbling_device_hits(clicks: DataFrame, size: str = "10 seconds", watermark: str | None = None) -> DataFrame:
    """Hits per device type in each ``size`` window of event time."""
    return (
        _with_event_time(clicks, watermark)
        .groupBy(F.window("event_ts", size), "device_type")
        .agg(F.count(F.lit(1)).alias("n_hits"))
        .select(*_window_cols(), "device_type", "n_hits")
    )


def sliding_total_hits(
    clicks: DataFrame, size: str = "60 seconds", slide: str = "30 seconds", watermark: str | None = None
) -> DataFrame:
    """All hits over the last ``size``, every ``slide``."""
    return (
        _with_event_time(clicks, watermark)
        .groupBy(F.window("event_ts", size, slide))
        .agg(F.count(F.lit(1)).alias("n_hits"))
        .select(*_window_cols(), "n_hits")
    )


def window_searchers(
    clicks: DataFrame, size: str = "30 seconds", watermark: str | None = None, rsd: float = APPROX_RSD
) -> DataFrame:
    """Approximate distinct users per product in each event-time window.

    A HyperLogLog++ sketch per (window, product) keeps state small however
    many users a product has; counts are deterministic for a given input.
    """
    return (
        _with_event_time(clicks, watermark)
        .select("event_ts", url_product("url").alias("product"), user_key().alias("user"))
        .where(F.col("product").isNotNull() & F.col("user").isNotNull())
        .groupBy(F.window("event_ts", size), "product")
        .agg(F.approx_count_distinct("user", rsd).alias("n_users"))
        .select(*_window_cols(), "product", "n_users")
    )

