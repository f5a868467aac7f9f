"""How users move between products within their visits."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.reports import VISIT_GAP_SECONDS, visit_moments
from shoplens.session import shared_dir

MIN_SHARE = 0.01
DAMPING = 0.85
#: Largest relative error of a score.
PRECISION = 1e-4


def visit_sequences(clicks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """(sequence): for each visit its products in order of time, those of one second together.

    A visit has at most one entry for each second, so even a crawler's row is
    bounded by the time that the log covers.
    """
    moments = visit_moments(clicks, gap_seconds).where("product is not null")
    seconds = moments.groupBy("customer_ip", "visit_start", "event_ts").agg(F.array_sort(F.collect_set("product")).alias("products"))
    visits = seconds.groupBy("customer_ip", "visit_start").agg(F.collect_list(F.struct("event_ts", "products")).alias("steps"))
    return visits.select(F.transform(F.array_sort("steps"), lambda s: s["products"]).alias("sequence"))


def frequent_paths(sequences: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Paths of two or more products that at least ``min_share`` of the visits contain.

    The products of a path are clicked one after the other, with anything in
    between. Sequences are mined by prefix projection: each frequent path is
    extended within the visits that contain it. Returns path (products joined
    by '&'), n_visits and share. Keep ``sequences`` stored, as they are read often.
    """
    total = sequences.count()
    # A little below the share, so that rounding loses no path; the exact bound follows.
    miner = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(sequences)
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda step: F.size(step) == 1)
    share = F.col("freq") / F.lit(float(max(total, 1)))
    paths = found.where(single & (share >= min_share))
    return paths.select(F.array_join(F.flatten("sequence"), "&").alias("path"), F.col("freq").alias("n_visits"), share.alias("share"))


def product_moves(clicks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS, folder: str | None = None) -> DataFrame:
    """(product, next_product, n): how often users went from one product directly to the next in a visit.

    Clicks of one second are ordered by product. ``next_product`` is null for
    the last click of a visit and for clicks that stay on their product. Windows cover one day of a visit; the step
    into the next day comes from a table with one row per visit and day.
    The visits are needed for both; with a new ``folder`` they are stored there
    instead of being worked out twice.
    """
    visit = ["customer_ip", "visit_start"]
    moments = visit_moments(clicks, gap_seconds).where("product is not null").select(*visit, "day", "event_ts", "product")
    if folder:
        moments.write.mode("error").parquet(folder)
        moments = clicks.sparkSession.read.parquet(folder)
    in_day = Window.partitionBy(*visit, "day").orderBy("event_ts", "product")
    by_day = Window.partitionBy(*visit).orderBy("day")
    firsts = moments.groupBy(*visit, "day").agg(F.min(F.struct("event_ts", "product"))["product"].alias("first"))
    firsts = firsts.select(*visit, "day", F.lead("first").over(by_day).alias("next_day"))
    steps = moments.select(*visit, "day", "product", F.lead("product").over(in_day).alias("same_day")).join(firsts, [*visit, "day"])
    steps = steps.select("product", F.coalesce("same_day", "next_day").alias("next_product"))
    moved = steps.withColumn("next_product", F.when(F.col("next_product") != F.col("product"), F.col("next_product")))
    return moved.groupBy("product", "next_product").agg(F.count("*").alias("n"))


def flow_rank(moves: DataFrame, damping: float = DAMPING, precision: float = PRECISION) -> tuple[DataFrame, int]:
    """Rank products by the moves that lead to them, and say how many rounds it took.

    A product passes its score on along its moves, in proportion to their
    number; a product without any passes it to all. The loop stops once no
    score can be further than ``precision`` (relative) from the solution. The
    catalogue and its moves are small next to the clicks, and stay on the cluster.
    """
    shared_dir(moves.sparkSession)
    # The moves are counted from all clicks, and used several times below.
    moves = moves.checkpoint()
    real = moves.where("next_product is not null")
    leaving = real.groupBy("product").agg(F.sum("n").alias("all"))
    links = real.join(leaving, "product").select("product", "next_product", (F.col("n") / F.col("all")).alias("part")).checkpoint()
    names = moves.select("product").union(real.select("next_product")).distinct()
    products = names.join(leaving.select("product", F.lit(True).alias("leads_on")), "product", "left").checkpoint()
    count = products.count()
    if not count:
        return products.select("product", F.lit(0.0).alias("score")), 0

    scores = products.select("product", "leads_on", F.lit(1.0 / count).alias("score"))
    stranded = scores.where("leads_on is null").agg(F.sum("score")).first()[0] or 0.0
    # Errors shrink by the damping each round, and no score is below (1 - damping) / count.
    enough = precision / 2 * (1 - damping) ** 2 / max(damping, 1e-9) / count
    rounds, change = 0, 1.0
    while change > enough:
        passed = links.join(scores, "product").groupBy("next_product").agg(F.sum(F.col("score") * F.col("part")).alias("got"))
        passed = passed.withColumnRenamed("next_product", "product")
        score = (1 - damping) / count + damping * (F.coalesce("got", F.lit(0.0)) + stranded / count)
        after = scores.join(passed, "product", "left").select("product", "leads_on", score.alias("score"), F.col("score").alias("before"))
        after = after.checkpoint()
        left = F.sum(F.when(F.col("leads_on").isNull(), F.col("score")))
        change, stranded = after.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.coalesce(left, F.lit(0.0))).first()
        scores, rounds = after.drop("before"), rounds + 1
    return scores.select("product", "score"), rounds
