"""Repeating or thinning sources so that their words meet target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import WORD, read_documents, stored, unused_name, whole_text

#: Weights of the sources by code point of their names, null last, repeating.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_DOCUMENTS = 256
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, source_docs, target) for each source.

    All targets add up to ``share`` times the words there are. A source gets
    level * weight words, but at most ``most`` times its own; the level is
    the one at which the total fits. The table has one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(named) - 1) % len(weights) + 1
    weighed = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
    full = F.col("source_size") * most
    by_limit = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0))
    leveled = weighed.withColumn("level", rest / F.sum("weight").over(onward))
    fits = F.when(F.col("level") <= full / F.col("weight"), F.struct(full / F.col("weight"), "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.least(full.cast("double"), F.coalesce(level * F.col("weight"), full.cast("double")))
    return leveled.select("source", "source_size", "source_docs", target.alias("target"))


def mixed_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    A source's rate is its target over its words. Every document is taken
    floor(rate) times, and once more with the probability of the rate's
    fraction, decided by a hash of ``seed``. Draws are spread evenly over
    documents of similar size in small blocks, so that a few long documents
    do not drive a source away from its target.

    Returns doc_id, size, source_size, target, copies and taken. Null texts
    have no words; null is a source of its own. Rows that repeat a doc_id
    count and are drawn one by one. Reruns give the same result.
    """
    size = F.regexp_count(whole_text(), F.lit(WORD)).cast("long")
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size")), "document_sizes")
    targets = source_targets(sizes, weights, share, most)
    joined = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    blocks = F.ceil(F.col("source_docs") / BLOCK_DOCUMENTS)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = joined.select(
        "doc_id",
        F.col("d.source").alias("source"),
        "size",
        "source_size",
        "target",
        rate.alias("rate"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks).alias("block"),
    )
    order = Window.partitionBy("source", "block").orderBy("size", F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    fraction = F.col("rate") - F.floor("rate")
    shift = F.pmod(F.xxhash64("source", "block", F.lit(seed + 2)), F.lit(1 << 30)) / float(1 << 30)
    place = F.row_number().over(order)
    extra = F.floor(shift + place * fraction) - F.floor(shift + (place - 1) * fraction)
    rows = rows.withColumn("copies", (F.floor("rate") + extra).cast("long"))
    return rows.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents of a folder: words that each document gives to it."""
    mix = mixed_copies(read_documents(spark, data_dir))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they are.

    Rows that repeat a doc_id share the copies that the mix takes of them all,
    as evenly as they can.
    """
    own_id, taken, rows, copy, place = (unused_name(docs, n) for n in ("mixed_id", "all_copies", "same_id", "copy", "place"))
    mix = mixed_copies(docs).groupBy(F.col("doc_id").alias(own_id)).agg(F.sum("copies").alias(taken), F.count("*").alias(rows))
    joined = docs.join(mix.where(F.col(taken) > 0), F.col("doc_id").cast("long").eqNullSafe(F.col(own_id)))

    def repeated(part: DataFrame, copies: Column) -> DataFrame:
        return part.withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*[F.col(f"`{c}`") for c in docs.columns])

    single = repeated(joined.where(F.col(rows) == 1), F.col(taken))
    if mix.where(F.col(rows) > 1).isEmpty():
        return single
    # The copies go round the rows of an id, so row i of n gets every n-th of them.
    order = Window.partitionBy(own_id).orderBy("text")
    several = joined.where(F.col(rows) > 1).withColumn(place, F.row_number().over(order))
    several = several.withColumn(taken, F.floor((F.col(taken) + F.col(rows) - F.col(place)) / F.col(rows)).cast("long"))
    return single.union(repeated(several.where(F.col(taken) > 0), F.col(taken)))
