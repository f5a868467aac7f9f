"""Top-k over per-user totals.

``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps
only its k best rows and the driver merges k rows per task, so no full sort
or range shuffle of the user table happens. Ties are broken by the user
text in binary order and null totals rank after all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clicks import trimmed
from shoplens.operators.reports import time_per_user

# A decimal number, optionally signed and with an exponent. Java-style
# suffixes ('12d'), hex floats, 'NaN' and 'Infinity' are not numbers here.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _top(totals: DataFrame, value: str, k: int, largest: bool) -> DataFrame:
    order = F.col(value).desc_nulls_last() if largest else F.col(value).asc_nulls_last()
    return totals.orderBy(order, F.col("customer_ip").asc()).limit(k)


def max_time_user(clicks: DataFrame, k: int = 1) -> DataFrame:
    """The k users with the largest total time."""
    totals = time_per_user(clicks).withColumnRenamed("total_time", "max_time")
    return _top(totals, "max_time", k, largest=True)


def min_time_user(clicks: DataFrame, k: int = 1) -> DataFrame:
    """The k users with the smallest total time."""
    totals = time_per_user(clicks).withColumnRenamed("total_time", "min_time")
    return _top(totals, "min_time", k, largest=False)


def top_time_users(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most total time, numbered 1 to k.

    Users whose times are all null are left out. Numbering runs over the k
    rows already taken, so the window sees at most k rows.
    """
    totals = time_per_user(clicks).where(F.col("total_time").isNotNull())
    top = _top(totals, "total_time", k, largest=True)
    w = Window.orderBy(F.col("total_time").desc(), F.col("customer_ip").asc())
    return top.select(F.row_number().over(w).alias("rank_no"), "customer_ip", "total_time")


def flat_time_per_user(flat: DataFrame) -> DataFrame:
    """Double totals per user over the all-text flat schema.

    time_spent counts only when it is a finite decimal number: 'NaN', text
    and empty fields are null.
    """
    text = F.col("time_spent")
    t = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    finite = F.when(F.abs(t) < F.lit(float("inf")), t)
    return (
        flat.select(trimmed("customer_ip").alias("customer_ip"), finite.alias("t"))
        .where(F.col("customer_ip").isNotNull())
        .groupBy("customer_ip")
        .agg(F.sum("t").alias("total"))
    )


def max_time_user_flat(flat: DataFrame, k: int = 1) -> DataFrame:
    """The k users with the largest double total over flat clicks."""
    return _top(flat_time_per_user(flat).withColumnRenamed("total", "max_time"), "max_time", k, True)


def min_time_user_flat(flat: DataFrame, k: int = 1) -> DataFrame:
    """The k users with the smallest double total over flat clicks."""
    return _top(flat_time_per_user(flat).withColumnRenamed("total", "min_time"), "min_time", k, False)

