"""Readers and parsers for the delimited text forms of clicks and lookups.

Schemas are declared, never inferred. Parsing is done with Column
expressions so it runs in whole-stage generated code on the executors and
works the same on batch tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.clicks import (
    INTEGER_TEXT,
    click_columns,
    empty_to_null,
    is_blank_line,
    line_fields,
    lookup_field,
    strip_one_cr,
)


def read_clicks(spark: SparkSession, path: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Scan tab-separated click files: no header, no quoting, nine fields.

    ``mode`` is Spark's CSV parse mode; PERMISSIVE turns bad values into
    nulls, FAILFAST stops at the first malformed line.
    """
    return (
        spark.read.schema(schemas.CLICKS)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("mode", mode)
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as one ``value`` column."""
    return spark.read.text(path)


def parse_click_lines(
    lines: DataFrame, value: str = "value", keep: list[str] | None = None, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Raw click lines to the nine typed click columns.

    One trailing carriage return is dropped, the line is split on tabs
    (quotes are ordinary characters), fields are trimmed of spaces and
    empty fields become null. Missing fields are null, extra fields are
    ignored, and time_spent is an INT only when it is a sign and digits.
    Blank lines give no row. Columns named in ``keep`` (such as a message
    id) are carried in front. Works on streams as well as tables.

    ``mode`` 'PERMISSIVE' reads malformed lines with nulls where values do
    not fit; 'FAILFAST' stops the job at the first malformed line.
    """
    keep = keep or []
    if mode.upper() == "FAILFAST":
        problem = click_line_problem(value)
        bad = problem.isNotNull() & (problem != "empty")
        check = F.when(bad, F.raise_error(F.concat(F.lit("malformed click line: "), problem)))
        lines = lines.where(check.isNull())
    elif mode.upper() != "PERMISSIVE":
        raise ValueError("mode must be PERMISSIVE or FAILFAST")
    # The line is split once, in its own projection, and the typed fields
    # come out of a one-row generator. Catalyst pushes a later filter (such
    # as "event time is valid") through projections by copying the field
    # expressions into it, once per reference; a generator's outputs stop
    # that, so each line is parsed once however the result is filtered.
    split = lines.where(~is_blank_line(F.col(value))).select(
        *[F.col(k) for k in keep], line_fields(F.col(value)).alias("_fields")
    )
    typed = F.inline(F.array(F.struct(*click_columns(F.col("_fields")))))
    return split.select(*[F.col(k) for k in keep], typed)


def click_line_problem(value: str | Column = "value") -> Column:
    """Why a click line is malformed, or null for a well-formed line.

    'empty' for blank lines, 'field_count' when the line has other than nine
    tab-separated fields, 'time_spent' when the seventh field is neither
    empty nor an INT. The first reason that applies is given.
    """
    v = F.col(value) if isinstance(value, str) else value
    stripped = strip_one_cr(v)
    fields = F.split(stripped, "\t", -1)
    t = F.trim(F.get(fields, 6))
    return (
        F.when(v.isNull() | (F.trim(stripped) == ""), F.lit("empty"))
        .when(F.size(fields) != len(schemas.CLICK_FIELDS), F.lit("field_count"))
        .when((t != "") & (~t.rlike(INTEGER_TEXT) | t.try_cast("int").isNull()), F.lit("time_spent"))
    )


def read_ip_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Scan the headerless comma-separated lookup into six text fields.

    The shipped files have Windows line ends; carriage returns and spaces
    are removed at both ends of every field and empty fields are null.
    """
    raw = (
        spark.read.schema(schemas.LOOKUP)
        .option("sep", ",")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("lineSep", "\n")
        .csv(path)
    )
    return clean_lookup(raw)


def clean_lookup(lookup: DataFrame) -> DataFrame:
    """Trim spaces and carriage returns from the six lookup fields."""
    return lookup.select(*[lookup_field(c).alias(c) for c in schemas.LOOKUP_FIELDS])


def _strip_parentheses(line: Column) -> Column:
    no_open = F.regexp_replace(line, r"^\(", "")
    return F.regexp_replace(no_open, r"\)\z", "")


def flat_fields(line: str | Column = "line") -> Column:
    """Comma-separated fields of a flat line, one '(' and one ')' removed."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(_strip_parentheses(c), ",", -1)


def parse_flat_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Flat click lines to eleven named text columns.

    Lines with exactly eleven fields give a row, fields trimmed of spaces
    and empty as null; other lines give none (see ``flat_line_rejects``).
    """
    fields = flat_fields(line)
    named = F.struct(
        *[empty_to_null(F.trim(F.get(F.col("_f"), i))).alias(name) for i, name in enumerate(schemas.FLAT_FIELDS)]
    )
    # As for click lines, a one-row generator keeps later filters from
    # copying the split into themselves.
    return (
        lines.select(fields.alias("_f"))
        .where(F.size("_f") == len(schemas.FLAT_FIELDS))
        .select(F.inline(F.array(named)))
    )


def flat_line_rejects(lines: DataFrame, line: str = "line") -> DataFrame:
    """Flat lines with the wrong number of fields, with the count found."""
    return (
        lines.select(F.col(line).alias("line"), F.size(flat_fields(line)).alias("n_fields"))
        .where(F.col("n_fields") != len(schemas.FLAT_FIELDS))
        .withColumn("reason", F.lit("field_count"))
    )


def read_flat_clicks(spark: SparkSession, path: str) -> DataFrame:
    """Scan flat click text files, with or without enclosing parentheses."""
    return parse_flat_lines(spark.read.text(path).withColumnRenamed("value", "line"))
