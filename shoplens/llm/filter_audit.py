"""How filters of a corpus interact, for every order in which they may run.

Each document gets a mask of the filters that it fails. Documents with one
mask meet the same fate in every order, so they are counted first and the
orders are walked once for each mask, not once for each document: a
higher-order SQL function folds a cell of the count along each order. The
results of all cells are then added up place by place.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import SPACE, read_documents, stored, whole_text

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = "[#$%&*|]"
MOST_FILTERS = 6
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text; true where it fails.

    A: few words. B: few distinct words. C: many capital letters. D: symbols.
    """
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < LEAST_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(SYMBOLS),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, A, B, C, D, E) of every row; part is the source, E an earlier copy.

    E is true where a smaller doc_id has the identical text. Null texts and
    sources count as empty. A row without doc_id is neither a copy nor the
    first of any. Rows that repeat a doc_id are judged one by one, and are no
    copies of each other.
    """
    checks = [failed.alias(name) for name, failed in text_failures(whole_text()).items()]
    digest = F.sha2(whole_text().cast("binary"), 256).alias("digest")
    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), part, digest, *checks), "failed_filters")
    # Joined on text and id, the copies of one text are spread over all tasks.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E")
    return rows.join(firsts, ["digest", "doc_id"], "left").select("doc_id", "part", *"ABCD", copied)


def interactions(rows: DataFrame, filters: list[str], losses: list[str]) -> DataFrame:
    """Count what each filter does at each step of every order of ``filters``.

    ``rows`` holds a column ``part``, a boolean column for each filter (true:
    the row fails it), named by one letter, and for each of ``losses`` (true:
    the row's removal is to be counted there). Null counts as false.

    Returns for each part, filter_order and step (from 1): kept (rows left
    after the step), removed, redundant (failing, but removed earlier),
    unique_fails (failing this filter only), ``<loss>_lost`` for each loss
    and shapley (the filter's removed rows, added up over all orders). A table
    without rows gives none.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters, as all their orders are walked")
    bits = {name: 1 << i for i, name in enumerate(filters)}
    mask = sum((F.coalesce(F.col(name), F.lit(False)).cast("int") * bit for name, bit in bits.items()), F.lit(0))
    weights = [F.count("*").alias("n"), *[F.count_if(F.col(c)).alias(c) for c in losses]]
    cells = rows.groupBy("part", mask.alias("mask")).agg(*weights)

    names = ["".join(order) for order in permutations(filters)]
    orders = F.array(*[F.array(*[F.lit(bits[f]) for f in order]) for order in names])
    counts = [*COUNTS, *[f"{c}_lost" for c in losses]]
    step = "struct<" + ",".join(f"{c}:bigint" for c in counts) + ">"
    none = F.lit(0).cast("long")

    def walk(order: Column) -> Column:
        def pass_filter(state: Column, bit: Column) -> Column:
            gone, fails = state["gone"], F.col("mask").bitwiseAND(bit) != 0
            now = fails & ~gone
            values = [
                F.when(gone | fails, none).otherwise(F.col("n")),
                F.when(now, F.col("n")).otherwise(none),
                F.when(fails & gone, F.col("n")).otherwise(none),
                F.when(F.col("mask") == bit, F.col("n")).otherwise(none),
                *[F.when(now, F.col(c)).otherwise(none) for c in losses],
            ]
            done = F.struct(*[v.alias(c) for v, c in zip(values, counts)]).cast(step)
            return F.struct((gone | fails).alias("gone"), F.concat(state["steps"], F.array(done)).alias("steps"))

        start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{step}>").alias("steps"))
        return F.aggregate(order, start, pass_filter, lambda state: state["steps"])

    walked = cells.select("part", F.posexplode(F.flatten(F.transform(orders, walk))).alias("place", "at"))
    added = walked.groupBy("part", "place").agg(*[F.sum(f"at.{c}").alias(c) for c in counts])

    number = F.floor(F.col("place") / len(filters)).cast("int")
    named = added.withColumn("filter_order", F.element_at(F.array(*map(F.lit, names)), number + 1))
    named = named.withColumn("step", F.col("place") % len(filters) + 1)
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return named.select("part", "filter_order", "step", *counts, F.sum("removed").over(own).alias("shapley"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five filters A to E treat ``docs``, per source.

    ``labels`` (doc_id, quality, toxic) tells good and toxic documents. If it
    has several rows for a document, one that says so is enough. Further
    columns are ignored.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return interactions(failed_filters(docs).join(marks, "doc_id", "left"), list("ABCDE"), ["good", "toxic"])


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interaction of the filters over all documents of a folder."""
    return filter_interactions(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
