"""Jobs about the products that users look at within their visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import visit_paths
from shoplens.session import run_dir
from shoplens.sources.tables import read_table


def frequent_product_paths(spark: SparkSession, data_dir: str, min_share: float = visit_paths.MIN_SHARE) -> DataFrame:
    """Products looked at one after the other in at least one visit in a hundred."""
    folder = run_dir(spark, "frequent_product_paths")
    visit_paths.visit_sequences(read_table(spark, data_dir, "webclicks")).write.parquet(folder + "/sequences")
    return visit_paths.frequent_paths(spark.read.parquet(folder + "/sequences"), min_share)


def product_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = visit_paths.DAMPING, out_dir: str | None = None
) -> DataFrame:
    """Products ranked by how much users move on to them from other products.

    ``out_dir`` (a fresh folder by default) gets the ``scores`` and ``rounds``,
    the number of rounds until they had converged.
    """
    out = out_dir or run_dir(spark, "product_flow_rank")
    moves = visit_paths.product_moves(read_table(spark, data_dir, "webclicks"), folder=out + "/visits")
    scores, rounds = visit_paths.flow_rank(moves, damping)
    scores.write.mode("error").parquet(out + "/scores")
    spark.createDataFrame([(rounds,)], "rounds long").write.mode("error").parquet(out + "/rounds")
    return spark.read.parquet(out + "/scores")
