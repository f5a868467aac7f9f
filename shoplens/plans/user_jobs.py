"""Jobs about the shop's users: where they are, how many there are, whether they return.

Each job reads the stored tables of a data folder. Tables that later runs use
again (networks, day summaries) and quality reports are written beside its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators import day_summaries, networks, recommend, reports
from shoplens.session import run_dir
from shoplens.sources.tables import read_table, table_path
from shoplens.streaming.aggregates import clicks_from_messages
from shoplens.streaming.sinks import start_batches
from shoplens.streaming.sources import messages, table_stream


def locate_unlisted_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Country of each clicking user without a lookup entry, by the nearest listed network.

    ``out_dir`` (a fresh folder by default) gets the ``networks`` table, the
    ``users`` and ``accuracy``: how often listed users are placed rightly when
    their own lookup rows are hidden.
    """
    out = out_dir or run_dir(spark, "locate_unlisted_users")
    lookup = read_table(spark, data_dir, "ip_lookup")
    networks.prefix_table(networks.listed_addresses(lookup)).write.mode("error").parquet(out + "/networks")
    prefixes = spark.read.parquet(out + "/networks")
    networks.hidden_user_accuracy(lookup, prefixes).write.mode("error").parquet(out + "/accuracy")
    users = networks.locate_users(read_table(spark, data_dir, "webclicks"), lookup, prefixes)
    users.write.mode("error").parquet(out + "/users")
    return spark.read.parquet(out + "/users")


def start_day_summaries(
    msgs: DataFrame, table: str, checkpoint: str, every: str = "5 minutes", available_now: bool = False
) -> StreamingQuery:
    """Keep the summaries of users per day and product up to date with the live feed."""
    update = day_summaries.summary_updater(table)
    return start_batches(msgs, lambda batch, _: update(clicks_from_messages(batch)), checkpoint, every, available_now)


def users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per product for every period of up to 30 days.

    The click log starts the table of day summaries and the feed is added to
    it. The periods are then answered from the summaries alone.
    """
    out = run_dir(spark, "users_any_period")
    day_summaries.start_summaries(read_table(spark, data_dir, "webclicks"), out + "/days")
    feed = messages(table_stream(spark, table_path(data_dir, "click_stream")))
    start_day_summaries(feed, out + "/days", out + "/checkpoint", available_now=True).awaitTermination()
    return day_summaries.period_users(day_summaries.read_summaries(spark, out + "/days"))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who first came on a day, how many came on each later day."""
    return reports.returning_users(read_table(spark, data_dir, "webclicks"))


def country_device_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and time for every mix of country, device and day, with all subtotals."""
    return reports.country_device_day_cube(read_table(spark, data_dir, "webclicks"), read_table(spark, data_dir, "ip_lookup"))


def recommend_products(
    spark: SparkSession, data_dir: str, k: int = recommend.TOP, seed: int = 0, out_dir: str | None = None
) -> DataFrame:
    """For every user the ``k`` products that they have not clicked but most likely will.

    ``out_dir`` (a fresh folder by default) gets the learned ``model``, the
    ``interest`` table with the numbers it uses for users and products, the
    ``test`` on hidden products and the recommended ``products``.
    """
    out = out_dir or run_dir(spark, "recommend_products")
    interest = recommend.product_interest(read_table(spark, data_dir, "webclicks"))
    interest.write.mode("error").parquet(out + "/clicked")
    recommend.with_ids(spark.read.parquet(out + "/clicked")).write.mode("error").parquet(out + "/interest")
    interest = spark.read.parquet(out + "/interest")
    if interest.isEmpty():
        return spark.createDataFrame([], "customer_ip string, rank int, product string")
    recommend.hidden_product_test(interest, k, seed).write.mode("error").parquet(out + "/test")
    model = recommend.fit_interest(interest, seed)
    model.write().save(out + "/model")
    names = [interest.select(c, f"{c}_id").distinct() for c in ("user", "product")]
    best = recommend.best_new_products(model, interest, k).join(names[0], "user_id").join(names[1], "product_id")
    best.selectExpr("user AS customer_ip", "rank", "product").write.mode("error").parquet(out + "/products")
    return spark.read.parquet(out + "/products")
