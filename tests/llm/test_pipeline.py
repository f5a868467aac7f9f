"""Stages that keep or repeat whole rows, and the chain of all stages."""

from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, near_dedup, source_mixing
from shoplens.llm.tables import ship_package
from tests.llm.samples import odd_texts, prose, table


def clashing(docs):
    """The same rows with columns named like those that operators add."""
    return docs.select("*", *[F.lit(7).alias(c) for c in ("kept_id", "mixed_id", "all_copies", "same_id", "copy", "place", "_kept_id", "_copies")])


def test_a_repeated_row_is_kept_once(spark):
    ship_package(spark)
    docs = clashing(table(spark, [prose(40, 1), prose(40, 2), prose(40, 1), None]))
    docs = docs.union(docs.where("doc_id < 2"))
    for drop in (exact_dedup.drop_copies, near_dedup.drop_near_copies):
        kept = drop(docs)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3]


def test_the_mix_emits_the_copies_it_reports(spark):
    ship_package(spark)
    docs = clashing(table(spark, [prose(5 + i, i) for i in range(60)]))
    docs = docs.union(docs.where("doc_id % 3 = 0")).union(docs.where("doc_id % 6 = 0"))
    told = Counter()
    for r in source_mixing.mixed_copies(docs).collect():
        told[r.doc_id] += r.copies
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +told


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    texts = [t for i in range(12) for t in (prose(150, i), prose(150, i) + " x", prose(150, i))] + odd_texts()
    docs = clashing(table(spark, texts)).drop("source").withColumn("source", F.lit("a"))
    folder = str(tmp_path)
    docs.union(docs.where("doc_id = 0")).write.parquet(folder + "/documents.parquet")
    # Made-up labels: every labelled document is good but the junk that repeats one word.
    labels = [(i, int(not (texts[i] or "").startswith("aa")), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and max(r.length for r in pieces) <= 2048
    groups = [{r.doc_id for r in pieces} & {3 * i, 3 * i + 1, 3 * i + 2} for i in range(12)]
    assert all(len(g) <= 1 for g in groups) and sum(map(len, groups)) > 6


def test_pipeline_of_no_documents(spark, tmp_path):
    folder = str(tmp_path)
    table(spark, ["x"]).limit(0).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
