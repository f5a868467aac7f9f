"""Checkpointed sinks for streaming reports, and readers for their output.

A report is written batch by batch into ``<path>/epoch=<id>``. A replayed
batch after a restart has the same id and overwrites its own folder, so no
batch is counted twice and none is lost. What a batch holds depends on
the output mode:

- ``update``: the rows whose aggregate changed in that batch. The current
  report is, per key, the row of the latest batch that has it.
- ``complete``: the whole report. The current report is the latest batch.
- ``append``: new final rows. The report is the union of all batches.

Each query needs its own checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

EPOCH = "epoch"


def _epoch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{EPOCH}={batch_id:012d}")

    return write


def start_report(
    df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = "30 seconds",
    mode: str = "update",
    available_now: bool = False,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming report that emits on a fixed interval.

    ``every`` is the processing-time trigger; ``available_now`` instead
    processes everything available (in as many batches as the source
    limits ask for) and stops.
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_epoch_writer(path))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    return w.start()


def start_console(df: DataFrame, checkpoint: str, every: str = "30 seconds", mode: str = "update", rows: int = 10):
    """Print each batch's first rows, as a monitoring console would."""
    return (
        df.writeStream.outputMode(mode)
        .format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )


def _snapshots(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def _latest_snapshot(spark: SparkSession, path: str):
    """(epoch, DataFrame) of the newest compacted snapshot, or None."""
    try:
        snaps = spark.read.parquet(_snapshots(path))
    except AnalysisException:
        return None
    upto = snaps.agg(F.max("upto")).collect()[0][0]
    if upto is None:
        return None
    return upto, snaps.where(F.col("upto") == upto).drop("upto")


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    others = [c for c in rows.columns if c not in keys and c != EPOCH]
    latest_row = F.max_by(F.struct(*others), F.col(EPOCH)).alias("_v")
    return rows.groupBy(*keys).agg(latest_row).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def read_report(spark: SparkSession, path: str, keys: list[str], mode: str = "update") -> DataFrame:
    """The current report from the batches written so far.

    In update mode, the newest compacted snapshot (see ``compact_report``)
    stands for all batches up to its epoch, so only later batches are read.
    """
    batches = spark.read.parquet(path)
    values = [c for c in batches.columns if c != EPOCH]
    if mode == "append":
        return batches.select(*values)
    if mode == "complete":
        latest = batches.agg(F.max(EPOCH).alias("_last"))
        return batches.join(latest, F.col(EPOCH) == F.col("_last")).select(*values)
    snap = _latest_snapshot(spark, path)
    if snap is not None:
        upto, base = snap
        later = batches.where(F.col(EPOCH) > upto)
        batches = base.withColumn(EPOCH, F.lit(upto).cast(batches.schema[EPOCH].dataType)).unionByName(later)
    return _latest_per_key(batches, keys).select(*values)


def compact_report(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Fold all finished update-mode batches into one snapshot.

    The snapshot is written beside the report as ``<path>_snapshots/
    upto=<epoch>``; batch folders are left in place (a running query may
    still replay its last batch), and readers start from the snapshot.
    Returns the epoch folded up to.
    """
    batches = spark.read.parquet(path)
    upto = batches.agg(F.max(EPOCH)).collect()[0][0]
    if upto is None:
        return None
    done = batches.where(F.col(EPOCH) <= upto)
    snap = _latest_snapshot(spark, path)
    if snap is not None:
        base_upto, base = snap
        done = base.withColumn(EPOCH, F.lit(base_upto).cast(batches.schema[EPOCH].dataType)).unionByName(
            done.where(F.col(EPOCH) > base_upto)
        )
    view = _latest_per_key(done, keys)
    view.write.mode("overwrite").parquet(f"{_snapshots(path)}/upto={upto}")
    return upto


def add_to_totals(changes: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Write the sums per key up to this batch: the previous batch's totals plus ``changes``.

    A replayed batch starts from the same totals and replaces its own folder,
    so nothing counts twice. ``read_report`` in complete mode gives the latest.
    """
    rows = changes
    if batch_id > 0:
        before = changes.sparkSession.read.schema(changes.schema).parquet(f"{path}/{EPOCH}={batch_id - 1:012d}")
        rows = rows.unionByName(before)
    totals = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in keys])
    totals.write.mode("overwrite").parquet(f"{path}/{EPOCH}={batch_id:012d}")


def start_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, every: str, available_now: bool = False
) -> StreamingQuery:
    """Hand every batch of ``stream`` to ``write(batch, batch_id)`` on a fixed interval.

    ``write`` may use the batch several times; its source is read once. A batch
    that comes from few large files is dealt to all cores first.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        cores = batch.sparkSession.sparkContext.defaultParallelism
        if batch.rdd.getNumPartitions() < cores:
            batch = batch.repartition(cores)
        batch = batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)).start()


def start_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", every: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Append rows to files; the sink's log makes each batch land once."""
    w = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif every:
        w = w.trigger(processingTime=every)
    return w.start()
