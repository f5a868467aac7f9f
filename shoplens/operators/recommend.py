"""Products that a user has not clicked yet but most likely will.

The model is Spark's implicit matrix factorisation: users and products get
short vectors whose product tells how likely a click is. It is trained on who
clicked which product, more clicks giving more confidence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.clicks import user_key
from shoplens.functions.urls import url_product
from shoplens.session import shared_dir

TOP = 5
RANK = 4
ROUNDS = 10
CONFIDENCE = 2.0
REGULARISATION = 1.0
BUCKET_NAMES = 100_000


def numbered(names: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column with an ``<column>_id`` from 0, as the factorisation wants integers.

    Names are numbered in buckets of bounded size, which then follow each other.
    """
    names = names.select(column).distinct()
    buckets = names.count() // BUCKET_NAMES + 1
    dealt = names.withColumn("bucket", F.pmod(F.xxhash64(column), F.lit(buckets)))
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(column)) - 1
    return dealt.withColumn("place", place).join(starts, "bucket").select(column, (F.col("start") + F.col("place")).cast("int").alias(f"{column}_id"))


def product_interest(clicks: DataFrame) -> DataFrame:
    """(user, product, n): how often each user clicked each product."""
    rows = clicks.select(user_key().alias("user"), url_product("url").alias("product"))
    return rows.where("user is not null and product is not null").groupBy("user", "product").agg(F.count("*").alias("n"))


def with_ids(interest: DataFrame) -> DataFrame:
    """(user, product, n, user_id, product_id), the model's input. Store it: numbers must not change under the model."""
    return interest.join(numbered(interest, "user"), "user").join(numbered(interest, "product"), "product")


def fit_interest(interest: DataFrame, seed: int = 0) -> ALSModel:
    """Learn vectors from rows with user_id, product_id and n."""
    shared_dir(interest.sparkSession)
    als = ALS(
        rank=RANK, maxIter=ROUNDS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=seed,
        userCol="user_id", itemCol="product_id", ratingCol="weight",
    )
    return als.fit(interest.select("user_id", "product_id", F.log1p("n").cast("float").alias("weight")))


def best_new_products(model: ALSModel, interest: DataFrame, k: int = TOP) -> DataFrame:
    """(user_id, rank, product_id): the ``k`` likeliest products that each user has not clicked.

    Among a user's best k + c products at least k are new if they clicked c.
    Users are asked for in classes of similar c, so that a crawler's long
    list does not lengthen everyone's.
    """
    clicked = interest.groupBy("user_id").agg(F.count("*").alias("c"))
    wanted = clicked.select("user_id", F.ceil(F.log2(F.col("c") + k)).cast("int").alias("power")).persist()
    found = []
    for power in sorted(r.power for r in wanted.select("power").distinct().collect()):
        users = wanted.where(F.col("power") == power).select("user_id")
        found.append(model.recommendForUserSubset(users, 1 << power).select("user_id", F.inline("recommendations")))
    wanted.unpersist()
    if not found:
        return interest.select("user_id", F.lit(1).alias("rank"), "product_id")
    new = reduce(DataFrame.union, found).join(interest, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), "product_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "product_id")


def hidden_products(interest: DataFrame, seed: int = 0) -> DataFrame:
    """(user_id, product_id): one random product of every user who clicked several."""
    drawn = F.min_by("product_id", F.xxhash64("user", "product", F.lit(seed))).alias("product_id")
    return interest.groupBy("user_id").agg(drawn, F.count("*").alias("c")).where("c > 1").drop("c")


def hidden_product_test(interest: DataFrame, k: int = TOP, seed: int = 0) -> DataFrame:
    """How often a hidden product is among a user's ``k`` recommendations.

    Returns one row: n_users, share_model, and share_popular, which is reached
    by recommending the products with the most users that the user does not know.
    """
    hidden = hidden_products(interest, seed).persist()
    if hidden.isEmpty():
        return hidden.agg(F.count("*").alias("n_users"), *[F.lit(None).cast("double").alias(f"share_{x}") for x in ("model", "popular")])
    shown = interest.join(hidden, ["user_id", "product_id"], "left_anti").persist()
    guessed = best_new_products(fit_interest(shown, seed), shown, k).join(hidden, ["user_id", "product_id"])

    # A hidden product is recommended if fewer than k products unknown to the user are more popular.
    # The order is over the catalogue, one row for each product.
    order = Window.orderBy(F.col("users").desc(), "product_id")
    popular = shown.groupBy("product_id").agg(F.count("*").alias("users")).select("product_id", F.row_number().over(order).alias("place"))
    placed = hidden.join(popular, "product_id").select("user_id", F.col("place").alias("hidden_place"))
    known = shown.join(popular, "product_id").join(placed, "user_id")
    ahead = known.groupBy("user_id", "hidden_place").agg(F.count_if(F.col("place") < F.col("hidden_place")).alias("known_ahead"))
    popular_hits = ahead.where(F.col("hidden_place") - F.col("known_ahead") <= k)

    total = hidden.agg(F.count("*").alias("n_users"))
    return total.select(
        "n_users",
        F.try_divide(F.lit(guessed.count()), F.col("n_users")).alias("share_model"),
        F.try_divide(F.lit(popular_hits.count()), F.col("n_users")).alias("share_popular"),
    )
