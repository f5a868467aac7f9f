"""Labelled image tables: validation, positional split, centring, sampling.

Rows are (image_id, shard, row_in_shard, label, pixels). Shards are named
``data_batch_K`` (training shards) or ``test_batch_K``; the position of a
row is its rank in (K, row_in_shard) order among valid rows of its kind.

Positions are computed without a global window: rows are cut into blocks
of at most ``BLOCK_ROWS`` consecutive ``row_in_shard`` values, a small
per-block count table gives each block's offset (a window over that small
table), and a window inside each block gives the rank within it. No task
ever holds more than one block, however large a shard is.

To split a dataset only the rows at which a split ends are looked up, in
their blocks; all others are compared with them. So pixels are never
shuffled for a split.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.schemas import IMAGE_SHAPE, IMAGE_SIZE
from shoplens.sources.images import binary_rows

BLOCK_ROWS = 1 << 16
N_CLASSES = 10
SPLITS = ("train", "validation", "test")
# ``data_batch_3``, ``test_batch_1`` or plain ``test_batch``, which comes before the numbered ones.
SHARD_NAME = r"^(data|test)_batch(?:_([0-9]+))?\z"


def validity_problem(pixels: str = "pixels", label: str = "label"):
    """Why a shard row is unusable ('pixel_length', 'label'), else null."""
    return F.when(~F.octet_length(pixels).eqNullSafe(IMAGE_SIZE), F.lit("pixel_length")).when(
        F.col(label).isNull() | (F.col(label) < 0) | (F.col(label) >= N_CLASSES), F.lit("label")
    )


def valid_rows(shards: DataFrame) -> DataFrame:
    """Shard rows with exactly one image of bytes and a label 0-9."""
    return shards.where(validity_problem().isNull())


def split_images(shards: DataFrame, n_train=None, n_val=None, n_test=None, splits=SPLITS) -> DataFrame:
    """Valid rows of the wanted splits, with their split and their pixels still as bytes."""
    rows = assign_splits(valid_rows(shards), n_train, n_val, n_test)
    return rows.where(F.col("split").isin(*splits))


def invalid_rows(shards: DataFrame) -> DataFrame:
    """Shard rows that cannot be used, with the reason."""
    return shards.select("image_id", "shard", "row_in_shard", validity_problem().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _in_blocks(images: DataFrame) -> DataFrame:
    """Rows of known shards with ``kind`` ('data'/'test'), ``shard_no`` and ``block``."""
    number = F.regexp_extract("shard", SHARD_NAME, 2).try_cast("long")
    return (
        images.withColumn("kind", F.regexp_extract("shard", SHARD_NAME, 1))
        .withColumn("shard_no", F.coalesce(number, F.lit(-1)))
        .where((F.col("kind") != "") & F.col("row_in_shard").isNotNull())
        .withColumn("block", F.floor(F.col("row_in_shard") / BLOCK_ROWS).cast("long"))
    )


def _block_offsets(keyed: DataFrame) -> DataFrame:
    """(kind, shard_no, block, n, offset): rows in each block and before it."""
    counts = keyed.groupBy("kind", "shard_no", "block").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("kind").orderBy("shard_no", "block").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))


def with_positions(images: DataFrame) -> DataFrame:
    """Add ``kind`` ('data'/'test') and ``pos``: 0-based rank of the row in
    (shard number, row_in_shard) order among rows of its kind.

    The rows are shuffled, so leave pixels out.
    """
    keyed = _in_blocks(images)
    inside = Window.partitionBy("kind", "shard_no", "block").orderBy("row_in_shard", "image_id")
    ranked = keyed.withColumn("rank_in_block", F.row_number().over(inside) - 1)
    return (
        ranked.join(_block_offsets(keyed).drop("n"), ["kind", "shard_no", "block"], "inner")
        .withColumn("pos", (F.col("offset") + F.col("rank_in_block")).cast("long"))
        .drop("shard_no", "block", "offset", "rank_in_block")
    )


def rows_at(images: DataFrame, places: list[tuple[str, int]]) -> dict[tuple[str, int], tuple]:
    """(shard number, row_in_shard, image_id) of the rows at a few (kind, position) places.

    Only the blocks that hold these places are ranked. Places beyond the last row are left out.
    """
    keyed = _in_blocks(images.select("image_id", "shard", "row_in_shard"))
    wanted = images.sparkSession.createDataFrame(places, "kind STRING, at BIGINT").distinct()
    blocks = _block_offsets(keyed).join(F.broadcast(wanted), "kind").where("at >= offset and at < offset + n")
    inside = Window.partitionBy("kind", "at").orderBy("row_in_shard", "image_id")
    ranked = keyed.join(F.broadcast(blocks), ["kind", "shard_no", "block"])
    ranked = ranked.withColumn("rank", F.row_number().over(inside) - 1).where("rank = at - offset")
    return {(r.kind, r.at): (r.shard_no, r.row_in_shard, r.image_id) for r in ranked.collect()}


def number_images(files: DataFrame) -> DataFrame:
    """Give the rows of shard files an ``image_id``: training shards first, then test shards, from 0 without gaps.

    Rows of a file are numbered already, so only the sizes of the files are added up.
    """
    keyed = _in_blocks(files)
    sizes = keyed.groupBy("kind", "shard_no", "shard").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("kind", "shard_no", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    numbered = keyed.join(F.broadcast(starts), "shard").withColumn("image_id", F.col("start") + F.col("row_in_shard"))
    return numbered.select("image_id", *files.columns)


def default_sizes(n_data: int, n_test: int) -> tuple[int, int, int]:
    """Train, validation and test sizes: 49,000 / 1,000 / 1,000 for 50,000
    training-shard rows and 10,000 test rows, in proportion otherwise."""
    n_val = math.ceil(n_data / 50)
    return n_data - n_val, n_val, math.ceil(n_test / 10)


def assign_splits(images: DataFrame, n_train=None, n_val=None, n_test=None) -> DataFrame:
    """Label rows 'train', 'validation' or 'test' by position; others drop."""
    kinds = images.select(F.regexp_extract("shard", SHARD_NAME, 1).alias("kind")).where(F.col("kind") != "")
    totals = {r.kind: r.n for r in kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    d_train, d_val, d_test = default_sizes(totals.get("data", 0), totals.get("test", 0))
    n_train = d_train if n_train is None else n_train
    n_val = d_val if n_val is None else n_val
    n_test = d_test if n_test is None else n_test
    ends = {"train": ("data", n_train), "validation": ("data", n_train + n_val), "test": ("test", n_test)}
    found = rows_at(images, list(ends.values()))
    place = F.struct("shard_no", F.col("row_in_shard").cast("long"), F.col("image_id").cast("long"))

    def before_end(split: str) -> Column:
        kind, end = ends[split]
        if end <= 0:
            return F.lit(False)
        inside = F.lit(True)
        if ends[split] in found:
            inside = place < F.struct(*[F.lit(v).cast("long") for v in found[ends[split]]])
        return (F.col("kind") == kind) & inside

    # The first split whose end lies behind a row has it.
    split = F.coalesce(*[F.when(before_end(name), F.lit(name)) for name in SPLITS])
    labelled = _in_blocks(images).withColumn("split", split)
    return labelled.where(F.col("split").isNotNull()).drop("kind", "shard_no", "block")


def train_positions(split_rows: DataFrame) -> DataFrame:
    """(pos, image_id) of the training rows, numbered from 0 without gaps."""
    train = split_rows.where(F.col("split") == "train").select("image_id", "shard", "row_in_shard")
    return with_positions(train).select("pos", "image_id")


def pixel_means(train: DataFrame, pixels: str = "pixels") -> list[float]:
    """Per-position mean of the pixel bytes of the rows given (the training split).

    Each task adds up its rows in whole numbers, so the result does not
    depend on partitions; only one vector of sums reaches the driver.
    """

    def add_up(batches):
        total, n = np.zeros(IMAGE_SIZE, np.int64), 0
        for rb in batches:
            total += binary_rows(rb.column(0), IMAGE_SIZE).sum(axis=0, dtype=np.int64)
            n += rb.num_rows
        yield pa.record_batch([pa.array([n]), pa.array([total.astype(np.float64)])], names=["n", "total"])

    sums = train.select(pixels).mapInArrow(add_up, "n BIGINT, total ARRAY<DOUBLE>")
    row = sums.select(F.sum("n").alias("n"), Summarizer.sum(array_to_vector("total")).alias("total")).first()
    if not row.n:
        return [0.0] * IMAGE_SIZE
    return [float(v) / row.n for v in row.total.toArray()]


def means_table(spark, means: list[float]) -> DataFrame:
    """Training means as (pos, mean) rows."""
    return spark.createDataFrame(list(enumerate(means)), "pos INT, mean DOUBLE")


def _channel_of(ch: int, c: int):
    def keep(x, i):
        return i % c == ch

    return keep


def reorder_channels(df: DataFrame, to: str = "last", features: str = "features", shape=IMAGE_SHAPE) -> DataFrame:
    """Convert features between channel-first and channel-last layout.

    'last': out[pixel * c + ch] = in[ch * plane + pixel]; 'first' is the
    inverse. The source array is only referenced outside the per-element
    lambdas (slices, zips, index filters), so chained conversions stay
    linear in the image size even when Catalyst merges the projections.
    """
    c, h, w = shape
    plane = h * w
    src = F.col(features)
    if to == "last":
        channels = [F.slice(src, ch * plane + 1, plane).alias(f"c{ch}") for ch in range(c)]
        zipped = F.arrays_zip(*channels)
        out = F.flatten(F.transform(zipped, lambda px: F.array(*[px[f"c{ch}"] for ch in range(c)])))
    elif to == "first":
        out = F.concat(*[F.filter(src, _channel_of(ch, c)) for ch in range(c)])
    else:
        raise ValueError("to must be 'last' or 'first'")
    return df.withColumn(features, out)


def draw_positions(spark, n: int, seed: int, t: int) -> DataFrame:
    """(draw, pos) for draws 0..n-1: pos = pmod(xxhash64(seed, draw), t).

    Each draw depends only on (seed, draw), never on partitioning; the
    64-bit hash makes the positions uniform over 0..t-1.
    """
    return spark.range(n).select(
        F.col("id").cast("int").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(t)).alias("pos"),
    )


def sample_batch(train: DataFrame, n: int, seed: int, n_train: int | None = None) -> DataFrame:
    """Exactly n draws, uniform with replacement over train rows.

    ``train`` needs the dense 0-based ``pos`` column. The n draws are
    joined to the train rows on position, so a row drawn twice appears
    twice.
    """
    spark = train.sparkSession
    t = n_train if n_train is not None else train.count()
    if t == 0 or n <= 0:
        return spark.createDataFrame([], "draw INT, image_id BIGINT")
    return draw_positions(spark, n, seed, t).join(train, "pos", "inner").drop("pos")


def drawn_batches(positions: DataFrame, rows: DataFrame, first: int, last: int, batch: int, seed: int, n_train: int) -> DataFrame:
    """The batches of training steps ``first`` to ``last``: (step, draw) and the columns of ``rows``.

    Step t takes the draws that ``draw_positions`` gives for the seed
    ``seed * 1,000,003 + t``. ``positions`` is what ``train_positions`` gives,
    ``rows`` has an ``image_id``.
    """
    place = F.col("id")
    step, draw = F.floor(place / batch).cast("long"), place % batch
    step_seed = F.pmod(F.lit(seed).cast("long") * 1_000_003 + F.col("step"), F.lit(1 << 31)).cast("int")
    draws = positions.sparkSession.range(first * batch, (last + 1) * batch).select(step.alias("step"), draw.alias("draw"))
    draws = draws.withColumn("pos", F.pmod(F.xxhash64(step_seed, "draw"), F.lit(n_train)))
    return draws.join(positions, "pos").join(rows, "image_id").drop("pos")


def label_counts(split_rows: DataFrame) -> DataFrame:
    """Images per split and label."""
    return split_rows.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_images"))

