"""Writers for reports and text exports, and readers for what they write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas


def escaped(text: Column) -> Column:
    """Text on one line: backslash, line feed and carriage return become \\e, \\n and \\r."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")), F.lit("\\e"), F.lit("\\"))


def write_report(df: DataFrame, path: str, key: str, value: str) -> None:
    """Save an aggregate as 'key<TAB>value' lines, sorted by key.

    The sort is a range-partitioned ``orderBy``, so files are sorted
    internally and in key order across files. A null key or value is
    written as an empty field; line breaks and backslashes are escaped.
    """
    line = F.concat(
        F.coalesce(escaped(F.col(key).cast("string")), F.lit("")),
        F.lit("\t"),
        F.coalesce(F.col(value).cast("string"), F.lit("")),
    )
    df.orderBy(F.col(key).asc_nulls_first()).select(line.alias("value")).write.mode("error").text(path)


def read_report(spark: SparkSession, path: str, key: str, key_type: str, value: str, value_type: str) -> DataFrame:
    """Read a key-tab-value report back; the key is split at the last tab."""
    lines = spark.read.option("lineSep", "\n").text(path)
    k = unescaped(F.regexp_extract("value", r"(?s)^(.*)\t[^\t]*\z", 1))
    v = F.regexp_extract("value", r"\t([^\t]*)\z", 1)
    return lines.select(
        F.nullif(k, F.lit("")).cast(key_type).alias(key),
        F.nullif(v, F.lit("")).cast(value_type).alias(value),
    )


def write_flat_clicks(flat: DataFrame, path: str) -> None:
    """Save flat clicks as plain comma-separated text, no header, no quoting.

    Null fields are written empty; text values are written as they are.
    """
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in schemas.FLAT_FIELDS])
    flat.select(line.alias("value")).write.mode("error").text(path)


NULL_TEXT = "\\N"


def write_flat_csv(flat: DataFrame, path: str) -> None:
    """Save flat clicks as comma-separated text without a header.

    Fields holding a comma or a quote are quoted, so every row reads back
    as written. Line breaks and backslashes are escaped. Nulls are written
    as ``\\N`` (the Hive convention), which keeps them apart from empty text
    and from that text itself.
    """
    (
        flat.select(*[escaped(F.col(c)).alias(c) for c in schemas.FLAT_FIELDS])
        .write.mode("error")
        .option("header", "false")
        .option("sep", ",")
        .option("escapeQuotes", "true")
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``write_flat_csv`` with the flat schema."""
    lines = (
        spark.read.schema(schemas.FLAT_CLICKS)
        .option("header", "false")
        .option("sep", ",")
        .option("mode", "FAILFAST")
        .option("nullValue", NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return lines.select(*[unescaped(F.col(c)).alias(c) for c in lines.columns])
