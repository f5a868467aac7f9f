"""Credentials in documents, judged by how many owners hold them.

A key that many repositories of many owners contain was copied from some
manual; one that a single owner holds and that looks random may still open a
door. All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read_documents, stored, whole_text

#: What counts as a candidate, in the order in which kinds are listed at one place.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
OPAQUE = r"[A-Za-z0-9_-]{32,}"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "opaque": OPAQUE}
ASSIGNED_LENGTH = 6
#: Owners from which on a value is a copied example.
COPIED_OWNERS = 3
#: Words by which examples give themselves away.
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|xxxx|1234567|abcdef"


def looks_live(value: Column) -> Column:
    """Long enough, of many different characters, and no placeholder."""
    variety = F.size(F.array_distinct(F.split(value, "")))
    return (F.char_length(value) >= 16) & (variety >= 8) & ~value.rlike(PLACEHOLDER)


def matches_of(docs: DataFrame, kind: str, order: int) -> DataFrame:
    """(row_id, text_key, start, order, kind, end, value) of one kind's matches.

    The text is cut at the matches; what lies between and the matches
    themselves add up to each place, counted in code points.
    """
    pattern = KINDS[kind]
    hit = docs.where(F.col("text").rlike(pattern))
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.transform(F.split("text", pattern, -1), F.char_length)
    value = F.regexp_extract_all("text", F.lit(pattern), F.lit(2)) if kind == "assign" else found
    pairs = F.arrays_zip(between.alias("gap"), found.alias("found"), value.alias("value"))
    rows = hit.select("doc_id", "text_key", "owner", F.posexplode(pairs).alias("place", "match"))
    rows = rows.where("match.found is not null")
    length = F.char_length("match.found")
    so_far = Window.partitionBy("doc_id", "text_key").orderBy("place")
    end = F.sum(F.col("match.gap") + length).over(so_far)
    return rows.select("doc_id", "text_key", "owner", (end - length).alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), end.alias("end"), "match.value")


def ownership(found: DataFrame) -> DataFrame:
    """(secret, owners, repositories): who holds each value in the whole corpus.

    A document stands for a repository. Counts are reduced by owner first, so
    a value with very many copies is a few rows when it is shuffled.
    """
    each = found.groupBy("secret", "owner", "doc_id").agg(F.lit(1).alias("one"))
    by_owner = each.groupBy("secret", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))


def joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """Find credentials in every row of ``docs``.

    Assignments to names like ``password``, cloud access keys and long
    hexadecimal strings always count. Other long random strings count only
    when they look live and fewer than COPIED_OWNERS owners hold them.

    Returns doc_id, the number of spans of the first three kinds (n_assign,
    n_access, n_hex), base_sha256 over them, all spans as kind:start:end,
    and n_live and n_copied: values that look live and belong to few owners,
    and values that many owners hold. Null counts as an empty text and as an
    owner of its own. Repeated rows get equal results.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(owner).cast("string").alias("owner"), whole_text().alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    hit = reduce(lambda a, b: a | b, [F.col("text").rlike(p) for p in KINDS.values()])
    once = stored(rows.where(hit).dropDuplicates(["doc_id", "text_key"]), "texts_with_candidates")
    found = reduce(DataFrame.union, [matches_of(once, kind, i) for i, kind in enumerate(KINDS)])
    found = found.where((F.col("kind") != "assign") | (F.char_length("value") >= ASSIGNED_LENGTH))
    found = stored(found.withColumn("secret", F.sha2(F.col("value").cast("binary"), 256)), "secret_candidates")

    copied = F.col("owners") >= COPIED_OWNERS
    judged = found.join(ownership(found), "secret").withColumn("copied", copied).withColumn("live", looks_live(F.col("value")) & ~copied)
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Z]") & F.col("value").rlike("[a-z]")
    judged = judged.where((F.col("kind") != "opaque") | (F.col("live") & mixed))
    span = F.struct("start", "order", "kind", "end", "live", "copied")
    by_text = judged.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    by_text = by_text.select(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key"), "spans")

    keys = rows.select("doc_id", "text_key")
    out = keys.join(by_text, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")), "left")
    spans = F.coalesce("spans", F.array().cast(by_text.schema["spans"].dataType))

    def count(test) -> Column:
        return F.size(F.filter(spans, test)).cast("long")

    def count_kind(kind: str) -> Column:
        return count(lambda s: s["kind"] == kind).alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"] != "opaque")
    return out.select(
        "doc_id",
        *map(count_kind, ("assign", "access", "hex")),
        F.sha2(joined_spans(base).cast("binary"), 256).alias("base_sha256"),
        joined_spans(spans).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: s["copied"]).alias("n_copied"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents of a folder; sources are the owners."""
    return scan_secrets(read_documents(spark, data_dir))
