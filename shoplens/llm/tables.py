"""Reading documents and keeping intermediate tables, shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import run_dir, ship_package

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder of tables; Python workers get this package."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh shared folder, or under ``folder``, and read it back.

    Later steps then start from files that outlive any executor instead of
    computing ``df`` again.
    """
    spark = df.sparkSession
    path = f"{folder}/{name}" if folder else run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(text: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def keep_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids``, all columns as they are.

    Of rows that agree in doc_id and text, one is left.
    """
    name = unused_name(docs, "kept_id")
    own = F.col("doc_id").cast("long")
    kept = docs.join(ids.select(F.col("doc_id").alias(name)).distinct(), own.eqNullSafe(F.col(name)), "left_semi")
    repeated = docs.groupBy(own.alias(name)).agg(F.count("*").alias("n")).where("n > 1").select(name)
    if repeated.isEmpty():
        return kept
    same = own.eqNullSafe(F.col(name))
    return kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def running_start(df: DataFrame, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one.

    Rows are ordered by ``part``, then by ``order``. The parts should be many
    and of bounded size; only one sum for each part meets in one task.
    """
    before = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(part).agg(F.sum(value).alias("_part_sum"))
    ahead = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(part, F.coalesce(F.sum("_part_sum").over(ahead), F.lit(0)).alias("_part_start"))
    within = df.withColumn("_within", F.coalesce(F.sum(value).over(before), F.lit(0)))
    joined = within.join(starts, part)
    return joined.withColumn(name, F.col("_part_start") + F.col("_within")).drop("_part_start", "_within")


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what long texts take at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
