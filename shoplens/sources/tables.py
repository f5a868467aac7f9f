"""Reading the stored tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import ship_package


def table_path(data_dir: str, name: str) -> str:
    """Each table lives as ``<data_dir>/<name>.parquet`` (a file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table; column pruning and filters reach the scan.

    Python workers get this package, for jobs that run functions in tasks.
    """
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
