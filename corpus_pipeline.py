"""Preparing a training corpus: from raw documents to packed sequences.

Poor documents go, then exact copies, then near copies; the rest is mixed to
the sources' target weights and packed into training sequences. Each stage
takes (spark, docs, data_dir) and its result is written and read again before
the next one starts, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import curve_packing, exact_dedup, near_dedup, quality_ranking, source_mixing
from shoplens.llm.tables import read_documents
from shoplens.session import run_dir, ship_package


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as poor; the score is learnt from the folder's labels."""
    return quality_ranking.keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def exact_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    ship_package(spark)
    return exact_dedup.drop_copies(docs)


def near_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents towards the sources' target weights."""
    return source_mixing.mix_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences; one row per piece of a document."""
    ship_package(spark)
    return curve_packing.pack_along_curve(docs)


STAGES = [
    ("quality classifier", quality_stage),
    ("exact dedup", exact_stage),
    ("near dedup", near_stage),
    ("source mixing", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_documents(spark, data_dir)
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage={number}")
        docs = spark.read.parquet(f"{folder}/stage={number}")
    return docs
