"""Loading, storing and exporting jobs for the click log and the lookup.

Each job works in a fresh run folder under the shared work folder: its
database, tables and files live there, so two runs never see each other's
rows. Jobs return the stored result read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import lookup as lookup_ops
from shoplens.operators import reports
from shoplens.session import run_dir
from shoplens.sources import catalog, sinks, text
from shoplens.sources.tables import read_table

DEVICE_PARTITIONS = ("device_type",)
CLICK_PARTITIONS = ("device_type", "redirected_from")
#: Clicks that one task compares with each other.
ROWS_PER_TASK = 1 << 20


def _run_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh database for one run, stored in the run folder."""
    folder = run_dir(spark, job)
    name = f"{job}_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, name, folder + "/warehouse")
    return folder, name


# -- ingest ---------------------------------------------------------------------


def ingest_click_lines(lines: DataFrame, table: str, quarantine: str, value: str = "value") -> None:
    """Append raw click lines to a click table, quarantining bad lines.

    Every non-blank line gives a click row (bad values read as null); lines
    with other than nine fields or a non-integer time_spent are also written
    to ``quarantine`` with the reason. Loading the same lines twice appends
    them twice, as a file load does.
    """
    spark = lines.sparkSession
    catalog.create_click_table(spark, table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine} (value STRING, reason STRING) USING parquet")
    problem = text.click_line_problem(value)
    bad = lines.select(F.col(value).alias("value"), problem.alias("reason")).where(
        F.col("reason").isNotNull() & (F.col("reason") != "empty")
    )
    catalog.insert_rows(bad, quarantine)
    catalog.insert_rows(text.parse_click_lines(lines, value), table)


def ingest_click_files(spark: SparkSession, path: str, table: str, quarantine: str) -> None:
    """Load tab-separated click files (lines split on '\\n' only)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    ingest_click_lines(lines, table, quarantine)


def ingest_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stream's archived click lines into a managed click table."""
    _, db = _run_database(spark, "ingest_click_log")
    lines = read_table(spark, data_dir, "click_stream").select("value")
    ingest_click_lines(lines, f"{db}.clicks", f"{db}.click_quarantine")
    return spark.table(f"{db}.clicks")


def ingest_lookup_rows(rows: DataFrame, table: str) -> None:
    """Append lookup rows, cleaned of spaces and CRs, to a lookup table."""
    catalog.create_lookup_table(rows.sparkSession, table)
    catalog.insert_rows(text.clean_lookup(rows), table)


def ingest_ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lookup into a managed six-column text table."""
    _, db = _run_database(spark, "ingest_ip_lookup")
    ingest_lookup_rows(read_table(spark, data_dir, "ip_lookup"), f"{db}.ip_lookup")
    return spark.table(f"{db}.ip_lookup")


# -- partitioned tables -----------------------------------------------------------


def store_partitioned(clicks: DataFrame, table: str, location: str, by: tuple[str, ...]) -> DataFrame:
    """Write clicks as an external table partitioned by ``by`` and read it back.

    Files are written with one folder per partition value, the table is
    declared over the folder (only if absent) and the partitions found
    there are registered. Rows are shuffled with a ``rebalance`` hint on the
    partition columns: adaptive execution then splits a dominant value
    (most clicks are 'mobile') into several tasks and merges rare ones, so
    files come out near the advisory size instead of one small file per
    task and partition.
    """
    spark = clicks.sparkSession
    others = [c for c in schemas.CLICK_FIELDS if c not in by]
    rows = clicks.select(*others, *by).hint("rebalance", *by)
    rows.write.mode("append").partitionBy(*by).parquet(location)
    catalog.create_external_click_table(spark, table, location, by, comment="Click log partitioned by " + ", ".join(by))
    catalog.recover_partitions(spark, table)
    return spark.table(table)


def load_partitioned_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log stored as an external table partitioned by device and referrer, read back."""
    folder, db = _run_database(spark, "load_partitioned_clicks")
    clicks = read_table(spark, data_dir, "webclicks")
    return store_partitioned(clicks, f"{db}.clicks_by_device", folder + "/clicks_by_device", CLICK_PARTITIONS)


def replace_device_partitions(table: str, incoming: DataFrame) -> DataFrame:
    """Overwrite only the device partitions present in ``incoming``."""
    catalog.overwrite_partitions(incoming.hint("rebalance", *DEVICE_PARTITIONS), table)
    return incoming.sparkSession.table(table)


# -- lookup snapshots ---------------------------------------------------------------


def write_snapshot(df: DataFrame, base: str, version: int) -> str:
    """Write a lookup snapshot as a new folder; older snapshots stay."""
    path = f"{base}/snapshot={version:06d}"
    df.write.mode("error").parquet(path)
    return path


def upsert_ip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge lookup reloads into a new (ip, country)-unique snapshot."""
    base = run_dir(spark, "upsert_ip_lookup") + "/ip_lookup"
    current = read_table(spark, data_dir, "ip_lookup")
    loads = read_table(spark, data_dir, "ip_lookup_loads")
    first = write_snapshot(text.clean_lookup(current), base, 0)
    merged = lookup_ops.upsert_by_key(spark.read.parquet(first), loads)
    return spark.read.parquet(write_snapshot(merged, base, 1))


# -- flat export ----------------------------------------------------------------------


def flat_export(clicks: DataFrame) -> DataFrame:
    """Click rows as eleven text fields; time_spent as decimal text."""
    flat = reports.flatten_clicks(clicks)
    return flat.withColumn("time_spent", F.col("time_spent").cast("string"))


def export_flat_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save flat clicks as comma-separated text and read the files back."""
    path = run_dir(spark, "export_flat_clicks") + "/flat_clicks"
    sinks.write_flat_csv(flat_export(read_table(spark, data_dir, "webclicks")), path)
    return sinks.read_flat_csv(spark, path)


def read_flat_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flat lines; lines with the wrong field count go to a quarantine."""
    lines = read_table(spark, data_dir, "flat_click_lines")
    quarantine = run_dir(spark, "read_flat_click_lines") + "/quarantine"
    text.flat_line_rejects(lines).write.mode("error").parquet(quarantine)
    return text.parse_flat_lines(lines)


# -- dedupe ---------------------------------------------------------------------------


def deal_clicks(clicks: DataFrame, rows: int = ROWS_PER_TASK) -> DataFrame:
    """Clicks with equal ones in one partition, and about ``rows`` in each.

    Hardly any two clicks are equal, so to collapse them a task has to hold
    all that it reads. A well compressed file has many millions.
    """
    parts = max(clicks.count() // rows + 1, clicks.sparkSession.sparkContext.defaultParallelism)
    return clicks.repartition(parts, *schemas.CLICK_FIELDS)


def dedupe_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse exact repeats, store the deduplicated table and read it back."""
    path = run_dir(spark, "dedupe_click_log") + "/clicks_deduped"
    clicks = deal_clicks(read_table(spark, data_dir, "webclicks"))
    reports.dedupe_clicks(clicks).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def parse_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed click columns of every non-blank message, with its id."""
    return text.parse_click_lines(read_table(spark, data_dir, "click_stream"), keep=["msg_id"])
