"""Exact copies, found through static filters over an immutable snapshot.

Texts are equal when they are identical without white space. The digests of a
snapshot lie in buckets, each with a binary fuse filter: three table cells
whose fingerprints combine to that of the digest, about 9 bits a digest. An
incoming digest that its filter does not know is new for certain. The others
meet the snapshot's exact buckets, where the texts themselves are compared.
Copies inside the incoming batch are grouped on their own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import keep_rows, read_documents, SPACE, stored, whole_text

BUCKET_DIGESTS = 50_000


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def cells_of(hashes: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three cells of each hash, in three segments that follow each other."""
    first = (hashes >> np.uint64(44)) * np.uint64(segments) >> np.uint64(20)
    inside = [(hashes >> np.uint64(s)) & np.uint64(segment - 1) for s in (0, 14, 28)]
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + x for i, x in enumerate(inside)]).astype(np.int64)


def fingerprints_of(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, segments, table) of a binary fuse filter over distinct keys.

    Cells that hold a single key are peeled off until none is left; then the
    table is filled in reverse order. Another seed is tried when keys remain.
    """
    n = max(len(keys), 2)
    segment = min(1 << 14, 1 << int(math.log(n) / math.log(3.33) + 2.25))
    size = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(size / segment) - 2)
    for seed in range(1000):
        hashes = mixed(keys, seed)
        cells = cells_of(hashes, segment, segments)
        length = (segments + 2) * segment
        held = np.bincount(cells.ravel(), minlength=length)
        owners = np.zeros(length, np.int64)
        for row in cells:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        peeled = []
        single = np.flatnonzero(held == 1)
        while len(single):
            own, at = np.unique(owners[single], return_index=True)
            peeled.append((own, single[at]))
            touched = cells[:, own]
            for row in touched:
                np.subtract.at(held, row, 1)
                np.bitwise_xor.at(owners, row, own)
            near = np.unique(touched)
            single = near[held[near] == 1]
        if sum(len(own) for own, _ in peeled) == len(keys):
            break
        if seed % 10 == 9:
            segments += 1 + segments // 8
    else:
        raise ValueError("no filter found; are the keys distinct?")
    table = np.zeros(length, np.uint8)
    prints = fingerprints_of(hashes)
    for own, cell in reversed(peeled):
        table[cell] = 0
        a, b, c = cells[:, own]
        table[cell] = prints[own] ^ table[a] ^ table[b] ^ table[c]
    return seed, segment, segments, table.tobytes()


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """False where a key is certainly not in the filter."""
    hashes = mixed(keys, seed)
    cells = np.frombuffer(table, np.uint8)[cells_of(hashes, segment, segments)]
    return cells[0] ^ cells[1] ^ cells[2] == fingerprints_of(hashes)


def snapshot_filters(digests: DataFrame, buckets: int) -> DataFrame:
    """One filter for each bucket of a snapshot's distinct digests (columns digest, key)."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        seed, segment, segments, table = build_filter(np.unique(group["key"].to_numpy()))
        return pd.DataFrame({"bucket": group["bucket"][:1], "seed": seed, "segment": segment, "segments": segments, "cells": [table]})

    keyed = digests.select(bucket_of(buckets), "key")
    return keyed.groupBy("bucket").applyInPandas(build, "bucket long, seed long, segment long, segments long, cells binary")


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).alias("bucket")


def screened(digests: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The incoming distinct digests that a snapshot may hold."""

    def screen(new: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(new):
            return new[["digest"]][:0]
        row = own.iloc[0]
        known = may_contain(new["key"].to_numpy(), int(row.seed), int(row.segment), int(row.segments), row.cells)
        return new.loc[known, ["digest"]]

    keyed = digests.select("digest", "key", bucket_of(buckets))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInPandas(screen, "digest string")


def without_space(text: str = "text") -> Column:
    return F.regexp_replace(whole_text(text), f"{SPACE}+", "")


def sha256_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def copy_groups(docs: DataFrame, incoming: Column, digest=sha256_digest) -> DataFrame:
    """Group every row with its exact copies.

    ``incoming`` tells the rows of the new batch from those of the snapshot.
    Returns doc_id, keep_id (of the longest original text, then the smallest
    id), group_size, kept and text_sha256. Null counts as an empty text, and
    all empty texts are copies. Rows that repeat a doc_id with one text stay
    or go together. Texts that share a digest but differ are never grouped
    across snapshot and batch. Further columns are ignored.
    """
    text = without_space()
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            digest(text).alias("digest"),
            F.char_length(whole_text()).cast("long").alias("n_chars"),
            F.coalesce(incoming, F.lit(False)).alias("incoming"),
        ),
        "text_digests",
    )
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best")
    groups = rows.groupBy("digest", "incoming").agg(best, F.count("*").alias("n"))
    groups = stored(groups.withColumn("key", F.xxhash64("digest")), "digest_groups")
    old, new = groups.where("not incoming"), groups.where("incoming")

    buckets = max(1, math.ceil(groups.count() / BUCKET_DIGESTS))
    maybe = screened(new, snapshot_filters(old, buckets), buckets)

    # One text of either side settles whether digests stand for equal texts.
    sides = groups.join(maybe, "digest").select("digest", (-F.col("best.minus_id")).alias("doc_id"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("bare"))
    shown = texts.join(sides, texts["doc_id"].eqNullSafe(sides["doc_id"])).where(digest(F.col("bare")) == F.col("digest"))
    equal = shown.groupBy("digest").agg((F.min("bare") == F.max("bare")).alias("equal")).where("equal")

    side = F.when(F.col("equal"), F.lit("both")).otherwise(F.col("incoming").cast("string"))
    alike = Window.partitionBy("digest", "side")
    merged = groups.join(equal, "digest", "left").withColumn("side", side)
    merged = merged.select(
        "digest",
        "incoming",
        (-F.max("best").over(alike)["minus_id"]).alias("keep_id"),
        F.sum("n").over(alike).alias("group_size"),
    )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.join(merged, ["digest", "incoming"]).select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.col("digest").alias("text_sha256"))


def store_snapshot(docs: DataFrame, path: str) -> None:
    """Write the digests of a snapshot and their filters to ``path``, for later batches.

    ``docs`` must not change afterwards. Each distinct text is written once,
    as its digest and the smallest doc_id that holds it.
    """
    digests = docs.select(sha256_digest(without_space()).alias("digest"), F.col("doc_id").cast("long").alias("doc_id"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("known_id")).withColumn("key", F.xxhash64("digest"))
    firsts = stored(firsts, "digests", path)
    buckets = max(1, math.ceil(firsts.count() / BUCKET_DIGESTS))
    snapshot_filters(firsts, buckets).withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/filters")


def known_copies(batch: DataFrame, snapshot: DataFrame, path: str) -> DataFrame:
    """(doc_id, known_id) of the rows of a later batch whose text a stored snapshot holds.

    ``path`` is what ``store_snapshot`` wrote for ``snapshot``. Only digests
    that pass its filters meet the stored digests, and one text of either
    side is compared for each digest found. Null counts as an empty text.
    Rows of the batch may repeat; an empty batch or snapshot gives no rows.
    """
    spark = batch.sparkSession
    filters = spark.read.parquet(f"{path}/filters")
    first = filters.select("buckets").first()
    buckets = first.buckets if first else 1
    own_id = F.col("doc_id").cast("long").alias("doc_id")
    rows = stored(batch.select(own_id, sha256_digest(without_space()).alias("digest")), "batch_digests")
    new = rows.groupBy("digest").agg(F.min("doc_id").alias("shown_id")).withColumn("key", F.xxhash64("digest"))
    maybe = screened(new, filters.drop("buckets"), buckets)
    found = stored(new.drop("key").join(maybe, "digest").join(spark.read.parquet(f"{path}/digests").drop("key"), "digest"), "known_digests")

    def shown(docs: DataFrame, wanted: str) -> DataFrame:
        texts = docs.select(own_id, without_space().alias("bare"))
        ids = found.select("digest", F.col(wanted).alias("wanted"))
        held = texts.join(ids, texts["doc_id"].eqNullSafe(ids["wanted"])).where(sha256_digest(F.col("bare")) == F.col("digest"))
        return held.select("digest", "bare")

    sides = shown(batch, "shown_id").union(shown(snapshot, "known_id"))
    equal = sides.groupBy("digest").agg((F.min("bare") == F.max("bare")).alias("equal")).where("equal")
    return rows.join(found.join(equal, "digest"), "digest").select("doc_id", "known_id")


def newer_half(docs: DataFrame) -> Column:
    """True for ids above the median: the later documents are the incoming batch."""
    middle = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), 0.5, 100)).first()[0]
    return F.col("doc_id") > F.lit(middle)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents of a folder.

    The older half of the ids is the snapshot, the newer half the batch that
    is checked against it.
    """
    docs = read_documents(spark, data_dir)
    return copy_groups(docs, newer_half(docs))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of exact copies, all columns as they are.

    Of rows that repeat both id and text, one is left.
    """
    groups = copy_groups(docs, newer_half(docs))
    return keep_rows(docs, groups.where("kept").select("doc_id"))
