"""Catalog work: databases, managed and external click tables, partitions.

Tables are Spark data source tables (Parquet unless stated); columns are
matched by position on insert, so every insert selects the declared order.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


def _ddl(schema, skip=()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema if f.name not in skip)


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database, stored at ``location`` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def create_click_table(spark: SparkSession, table: str, fmt: str = "parquet") -> None:
    """A managed nine-column click table with the fixed schema."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schemas.CLICKS)}) USING {fmt}")


def create_lookup_table(spark: SparkSession, table: str, fmt: str = "parquet") -> None:
    """A managed six-column text lookup table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schemas.LOOKUP)}) USING {fmt}")


def create_external_click_table(
    spark: SparkSession,
    table: str,
    location: str,
    partitioned_by: tuple[str, ...] = (),
    comment: str = "Click log",
    fmt: str = "parquet",
) -> None:
    """An external click table over a folder, created only if absent.

    Partition columns go last, in the given order. Dropping the table
    keeps its files.
    """
    cols = _ddl(schemas.CLICKS, skip=partitioned_by)
    part_cols = ", ".join(f"`{c}` STRING" for c in partitioned_by)
    all_cols = cols + (", " + part_cols if part_cols else "")
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({all_cols}) USING {fmt}{part} "
        f"COMMENT '{comment}' LOCATION '{location}'"
    )


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register partitions found as folders under the table's location."""
    spark.catalog.recoverPartitions(table)


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert by position in the table's column order."""
    cols = [f.name for f in df.sparkSession.table(table).schema]
    df.select(*cols).write.insertInto(table, overwrite=overwrite)


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Within the block, an overwriting insert replaces only the partitions
    present in the inserted rows. The writer option is ignored by
    ``insertInto``, so the session setting is switched and restored."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, old)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of ``table`` that ``df`` has rows for."""
    with dynamic_partition_overwrite(df.sparkSession):
        insert_rows(df, table, overwrite=True)


def create_tables(spark: SparkSession, db: str, location: str | None = None) -> tuple[str, str]:
    """Create a database with a managed click table and a lookup table."""
    create_database(spark, db, location)
    clicks, lookup = f"`{db}`.clicks", f"`{db}`.ip_lookup"
    create_click_table(spark, clicks)
    create_lookup_table(spark, lookup)
    return clicks, lookup


def load_table(df: DataFrame, table: str) -> None:
    """Append rows to a table; loading the same input twice doubles them."""
    insert_rows(df, table)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a table back; partition columns come last."""
    return spark.table(table)


def run_sql(spark: SparkSession, text: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views and run SQL over them.

    View names are case-insensitive in Spark SQL, as table names are.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
