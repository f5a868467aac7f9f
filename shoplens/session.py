"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

APP_NAME = "shoplens"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    initial_partitions: int | None = None,
    advisory_partition_size: str = "256m",
) -> SparkSession:
    """A session with the settings every job here relies on.

    Time is pinned to UTC, adaptive execution is on (partition coalescing,
    skew-join splitting), the web UI is off, and streaming state lives in
    RocksDB with changelog checkpoints, so large per-key or per-window state
    stays off the JVM heap and each batch writes only what changed.

    Shuffle sizing: adaptive execution starts every shuffle with
    ``initial_partitions`` partitions (when given) and merges them up to
    ``advisory_partition_size``. On a large cluster set it from the largest
    shuffle, about its bytes / 256 MB (tens of thousands for multi-terabyte
    exact-distinct or dedup shuffles); aggregates shrink most shuffles far
    below that and get merged automatically.
    """
    b = SparkSession.builder.appName(APP_NAME)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    b = b.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_size)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_partitions:
        b = b.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    It is the folder named by ``spark.checkpoint.dir``, or the checkpoint
    folder that the application set itself. A local session that has
    neither uses its warehouse folder. On a cluster that folder may lie on
    one machine, so a missing setting is an error there.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if conf:
        if not current:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shoplens_work"
    spark.sparkContext.setCheckpointDir(base)
    return base


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package wherever the session runs.

    Functions that run inside tasks are sent by name, so every worker needs
    the modules they live in. The package goes to the executors as a zip
    file, once per application.
    """
    sc = spark.sparkContext
    if getattr(sc, "_shoplens_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="shoplens-")) / "shoplens.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    sc._shoplens_shipped = True


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{APP_NAME}/{job}/{uuid.uuid4().hex}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


@contextmanager
def scratch_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh shared folder that is removed when the block ends."""
    folder = run_dir(spark, job)
    try:
        yield folder
    finally:
        remove_folder(spark, folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let each query built in the block delete its shuffle files as soon as it ends.

    Otherwise they stay until the driver's garbage collection finds them
    unused, so a loop of many small steps fills the executors' disks. Use it
    where every step ends in a checkpoint or a written table: a DataFrame
    that is run twice would compute its shuffles anew.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
