"""Batch click-log jobs: read the stored tables of a data folder, run one
report and return it. Jobs whose report is also saved write it under a
fresh folder in the shared work folder and return what was written, read
back, so the saved form is the one checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import approx, ranking, reports
from shoplens.operators.lookup import lookup_history
from shoplens.session import run_dir
from shoplens.sources import sinks, text
from shoplens.sources.tables import read_table


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "webclicks")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ip_lookup")


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.parse_flat_lines(read_table(spark, data_dir, "flat_click_lines"))


def _saved_report(spark, df, job, key, key_type, value, value_type) -> DataFrame:
    path = run_dir(spark, job) + "/report"
    sinks.write_report(df, path, key, value)
    return sinks.read_report(spark, path, key, key_type, value, value_type)


def filter_product_clicks(spark: SparkSession, data_dir: str, product: str = reports.DEFAULT_PRODUCT) -> DataFrame:
    """Click rows whose first URL parameter is the given product (exact, case kept)."""
    return reports.filter_product(_clicks(spark, data_dir), product)


def flatten_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click rows with the URL replaced by domain, product and product type."""
    return reports.flatten_clicks(_clicks(spark, data_dir))


def url_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain, product and product type of every distinct URL."""
    return reports.url_fields(_clicks(spark, data_dir))


def url_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-export tokens of every distinct URL, for position-based extraction."""
    return reports.url_token_table(_clicks(spark, data_dir))


def click_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC timestamp of every distinct (date, time) text pair; null when invalid."""
    return reports.click_event_times(_clicks(spark, data_dir))


def join_clicks_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the country, state and city of every lookup row of its IP."""
    return reports.join_country(_clicks(spark, data_dir), _lookup(spark, data_dir))


def users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows per country, saved and returned as a key-tab-value report."""
    df = reports.users_per_country(_lookup(spark, data_dir))
    return _saved_report(spark, df, "users_per_country", "country", "string", "n_users", "bigint")


def distinct_users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct IPs per lookup country, saved as a key-tab-value report."""
    df = reports.distinct_users_per_country(_lookup(spark, data_dir))
    return _saved_report(spark, df, "distinct_users_per_country", "country", "string", "n_users", "bigint")


def product_searches(spark: SparkSession, data_dir: str, product: str = reports.DEFAULT_PRODUCT) -> DataFrame:
    """Clicks on one product, saved as a key-tab-value report."""
    df = reports.product_searches(_clicks(spark, data_dir), product)
    return _saved_report(spark, df, "product_searches", "product", "string", "n_searches", "bigint")


def product_searchers(spark: SparkSession, data_dir: str, product: str = reports.DEFAULT_PRODUCT) -> DataFrame:
    """Distinct users with a click on one product."""
    return reports.product_searchers(_clicks(spark, data_dir), product)


def time_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time per user, saved as a key-tab-value report sorted by user."""
    df = reports.time_per_user(_clicks(spark, data_dir))
    return _saved_report(spark, df, "time_per_user", "customer_ip", "string", "total_time", "bigint")


def time_per_user_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total time per user under each lookup country of the user's IP."""
    return reports.time_per_user_country(_clicks(spark, data_dir), _lookup(spark, data_dir))


def max_time_user(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k users with the most total time, saved as a key-tab-value report."""
    df = ranking.max_time_user(_clicks(spark, data_dir), k)
    saved = _saved_report(spark, df, "max_time_user", "customer_ip", "string", "max_time", "bigint")
    return saved.orderBy(F.col("max_time").desc_nulls_last(), "customer_ip")


def min_time_user(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k users with the least total time, saved as a key-tab-value report."""
    df = ranking.min_time_user(_clicks(spark, data_dir), k)
    saved = _saved_report(spark, df, "min_time_user", "customer_ip", "string", "min_time", "bigint")
    return saved.orderBy(F.col("min_time").asc_nulls_last(), "customer_ip")


def top_time_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most total time, numbered from 1."""
    return ranking.top_time_users(_clicks(spark, data_dir), k)


def max_time_user_flat(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k users with the largest time total over the flat text lines."""
    return ranking.max_time_user_flat(_flat(spark, data_dir), k)


def min_time_user_flat(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The k users with the smallest time total over the flat text lines."""
    return ranking.min_time_user_flat(_flat(spark, data_dir), k)


def product_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, distinct users and total time for every product."""
    return reports.product_search_summary(_clicks(spark, data_dir))


def product_type_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per product and product type."""
    return reports.product_type_searches(_clicks(spark, data_dir))


def domain_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per shop domain."""
    return reports.domain_clicks(_clicks(spark, data_dir))


def country_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicking users and their total time per lookup country."""
    return reports.country_time_totals(_clicks(spark, data_dir), _lookup(spark, data_dir))


def device_referrer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and time per device type and referrer."""
    return reports.device_referrer_time(_clicks(spark, data_dir))


def hourly_device_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits and time per device type in each UTC clock hour."""
    return reports.hourly_device_hits(_clicks(spark, data_dir))


def daily_country_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per day and lookup country."""
    return reports.daily_country_users(_clicks(spark, data_dir), _lookup(spark, data_dir))


def click_users_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicking users with no lookup row, with their clicks and time."""
    return reports.users_without_location(_clicks(spark, data_dir), _lookup(spark, data_dir))


def ips_in_many_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup IPs listed under two or more countries."""
    return reports.ips_in_many_countries(_lookup(spark, data_dir))


def top_product_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most clicked product (ties to the smallest product)."""
    return reports.top_product_per_user(_clicks(spark, data_dir))


def approx_distinct_users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct clicking users per lookup country (HyperLogLog)."""
    return approx.approx_distinct_users_per_country(_clicks(spark, data_dir), _lookup(spark, data_dir))


def approx_product_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per product (HyperLogLog)."""
    return approx.approx_product_searchers(_clicks(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per day (HyperLogLog)."""
    return approx.approx_daily_active_users(_clicks(spark, data_dir))


def approx_time_quantiles_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time per device."""
    return approx.approx_time_quantiles_per_device(_clicks(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least 1% of product clicks, from a bounded-memory summary."""
    return approx.approx_top_products(_clicks(spark, data_dir))


def country_device_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and time per lookup country and device type."""
    return reports.country_device_time(_clicks(spark, data_dir), _lookup(spark, data_dir))


def hourly_product_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and distinct users per product in each UTC clock hour."""
    return reports.hourly_product_searches(_clicks(spark, data_dir))


def referrer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each referrer's product clicks split by product, with shares."""
    return reports.referrer_product_mix(_clicks(spark, data_dir))


def region_time_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and time per country and state, by the location listed when each click happened.

    The lookup's history is written first and read back for the join.
    """
    path = run_dir(spark, "region_time_as_of") + "/lookup_history"
    lookup_history(_lookup(spark, data_dir), read_table(spark, data_dir, "ip_lookup_loads")).write.mode("error").parquet(path)
    return reports.region_time_as_of(_clicks(spark, data_dir), spark.read.parquet(path))


def products_clicked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same users click, and how much more often than by chance."""
    return reports.products_clicked_together(_clicks(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, half an hour without a click apart: length, clicks, products and time."""
    return reports.user_visits(_clicks(spark, data_dir))
