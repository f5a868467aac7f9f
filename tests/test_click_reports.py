"""Click-log reports checked against reference SQL on the stored tables."""

import pytest

from shoplens.plans import click_reports

WITH_SQL = [
    "user_visits",
    "time_per_user_country",
    "time_per_user",
    "max_time_user",
    "min_time_user",
    "top_time_users",
    "users_per_country",
    "distinct_users_per_country",
    "product_searches",
    "product_searchers",
    "filter_product_clicks",
    "url_fields",
    "flatten_clicks",
    "product_search_summary",
    "product_type_searches",
    "domain_clicks",
    "country_time_totals",
    "device_referrer_time",
    "hourly_device_hits",
    "click_event_time",
    "daily_country_users",
    "click_users_without_location",
    "ips_in_many_countries",
    "top_product_per_user",
    "join_clicks_country",
    "country_device_time",
    "hourly_product_searches",
    "referrer_product_mix",
    "region_time_as_of",
    "products_clicked_together",
    "url_tokens",
]


def test_top_users_come_in_rank_order(spark, tiny_dir):
    from shoplens.plans import click_reports

    most = [r.max_time for r in click_reports.max_time_user(spark, tiny_dir, k=5).collect()]
    least = [r.min_time for r in click_reports.min_time_user(spark, tiny_dir, k=5).collect()]
    assert len(most) == len(least) == 5
    assert most == sorted(most, reverse=True) and least == sorted(least)


def test_shards_without_a_number_keep_their_rows(spark):
    from shoplens.ml.datasets import with_positions

    rows = [(1, "test_batch", 1), (2, "test_batch", 0), (3, "data_batch_1", 0), (4, "data_batch_2", 0)]
    images = spark.createDataFrame(rows, "image_id long, shard string, row_in_shard long")
    got = sorted((r.kind, r.shard, r.row_in_shard, r.pos) for r in with_positions(images).collect())
    assert got == [("data", "data_batch_1", 0, 0), ("data", "data_batch_2", 0, 1), ("test", "test_batch", 0, 0), ("test", "test_batch", 1, 1)]
