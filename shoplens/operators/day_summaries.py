"""Distinct users of each product for any period, from one small summary per day.

A summary is a HyperLogLog sketch of the users who clicked a product on a day.
Its size has a bound, however many clicks there are, and sketches can be merged:
the users of a period are those of its days' sketches. Adding a click twice
changes nothing, so retries and replayed batches do no harm.

A summary table is stored as ``day=<date>/version=<n>``. An update writes new
versions of the days that it touches; each day's newest version counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.clicks import click_date, user_key
from shoplens.functions.urls import url_product
from shoplens.session import remove_folder

#: A sketch has 2^14 registers: the usual error is 0.8%, the size at most 16 KB.
SKETCH_BITS = 14
LONGEST_DAYS = 30
SUMMARIES = "product string, users binary, day date, version long"


def summarize_days(clicks: DataFrame) -> DataFrame:
    """(day, product, users): one sketch of users for each day and product."""
    rows = clicks.select(click_date("access_date").alias("day"), url_product("url").alias("product"), user_key().alias("user"))
    rows = rows.where("day is not null and product is not null and user is not null")
    return rows.groupBy("day", "product").agg(F.hll_sketch_agg("user", F.lit(SKETCH_BITS)).alias("users"))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """(product, users, day, version): the newest summaries of every day."""
    rows = spark.read.schema(SUMMARIES).parquet(table)
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(newest, ["day", "version"]).select("product", "users", "day", "version")


def start_summaries(clicks: DataFrame, table: str) -> None:
    """Start a summary table at ``table`` from a historical click log."""
    rows = summarize_days(clicks).withColumn("version", F.lit(0).cast("long"))
    rows.write.mode("error").partitionBy("day", "version").parquet(table)


def summary_updater(table: str) -> Callable[[DataFrame], None]:
    """A function that adds clicks to a summary table by changing their days only.

    A day's version before the last is removed if this updater wrote it
    itself; readers that started on it have had a whole update's time.
    """
    written: dict[str, list[int]] = {}

    def update(clicks: DataFrame) -> None:
        spark = clicks.sparkSession
        new = summarize_days(clicks).persist()
        try:
            days = [r.day for r in new.select("day").distinct().collect()]
            if not days:
                return
            old = read_summaries(spark, table).where(F.col("day").isin(days))
            version = (old.agg(F.max("version")).first()[0] or 0) + 1
            merged = old.select("day", "product", "users").unionByName(new).groupBy("day", "product")
            merged = merged.agg(F.hll_union_agg("users").alias("users")).withColumn("version", F.lit(version).cast("long"))
            # Written under a version of its own, so what is read here stays as it is.
            writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day", "version").parquet(table)
        finally:
            new.unpersist()
        for day in map(str, days):
            own = written.setdefault(day, [])
            own.append(version)
            if len(own) > 2:
                remove_folder(spark, f"{table}/day={day}/version={own.pop(0)}")

    return update


def period_users(summaries: DataFrame, longest: int = LONGEST_DAYS) -> DataFrame:
    """Approximate users of each product for all periods of up to ``longest`` days.

    Returns product, first_day, last_day and n_users for every pair of days on
    which the product was clicked. A running union over the days after each
    first day merges every sketch once for each period that it ends.
    """
    days = summaries.select("product", F.col("day").alias("last_day"), "users")
    firsts = summaries.select("product", F.col("day").alias("first_day"))
    within = F.datediff("last_day", "first_day").between(0, longest - 1)
    periods = days.join(firsts, "product").where(within)
    so_far = Window.partitionBy("product", "first_day").orderBy("last_day")
    n_users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return periods.select("product", "first_day", "last_day", n_users.alias("n_users"))
