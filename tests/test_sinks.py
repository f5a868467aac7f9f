"""Writers read back exactly what they were given, awkward values included."""

from shoplens import schemas
from shoplens.sources import sinks


def test_flat_csv_round_trip(spark, tmp_path):
    # Made-up flat rows with commas, quotes, spaces, empty text and nulls.
    rows = [
        ("2024-01-01", " 00:00:05", "h", "GET", "1.1.1.1", "ex,ample", 'say "hi"', "", "30", None, "mobile "),
        (None, "", None, "GET", "", "example", "eyewear", "sun", None, "search", None),
        ("a\nb", "\r", "\\N", "\\n", "c\u0085d", "\\", "\\e", "x\r\ny", "1", "\\\\N", "z"),
    ]
    df = spark.createDataFrame(rows, schemas.FLAT_CLICKS)
    path = str(tmp_path / "flat")
    sinks.write_flat_csv(df, path)
    back = sinks.read_flat_csv(spark, path)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_report_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("UK", 3), (None, 2), ("a\tb", 1), ("IND", None), ("x\ny\r\u0085\\n", 4)], "country string, n bigint")
    path = str(tmp_path / "report")
    sinks.write_report(df, path, "country", "n")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert "UK\t3" in lines and "\t2" in lines
    back = sinks.read_report(spark, path, "country", "string", "n", "bigint")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_project_measure_reads_text_that_is_no_number_as_null(spark):
    from shoplens.operators.reports import project_measure

    df = spark.createDataFrame([("u", "abc"), ("u", "7")], "customer_ip string, time_spent string")
    assert sorted(project_measure(df).collect(), key=str) == [("u", 7), ("u", None)]


def test_workers_find_the_package_from_any_folder(tmp_path):
    """A fresh process in an empty folder, with the package on the caller's path only."""
    import os
    import subprocess
    import sys
    from pathlib import Path

    import shoplens
    from tests.conftest import data_root

    code = f"""
import sys; sys.path.insert(0, {str(Path(shoplens.__file__).parents[1])!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
from shoplens.plans import click_reports, image_jobs
for job in (click_reports.approx_top_products, image_jobs.read_image_shards, image_jobs.parameter_gradients):
    assert job(spark, {os.path.join(data_root(), "sf0.001")!r}).count() > 0
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
