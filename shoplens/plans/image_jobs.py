"""Image dataset, scoring and training jobs over a data folder.

Tables read: ``image_shards`` (labelled pixel bytes), ``model_params`` (the
stored network), ``image_files`` (uploaded files as a binary listing).
Side outputs (quarantines, written datasets, models) go to a fresh folder
under the shared work folder.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import scores as S
from shoplens.ml import datasets, network, scoring, similar, training
from shoplens.session import run_dir
from shoplens.sources.images import decode_image_files, decode_pixels, read_shard_files
from shoplens.sources.tables import read_table

HISTORY = "iteration INT, epoch INT, loss DOUBLE, train_acc DOUBLE, val_acc DOUBLE"


def _shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_shards")


def _model(spark: SparkSession, data_dir: str, model_id: str = scoring.DEFAULT_MODEL) -> dict:
    return scoring.load_model(read_table(spark, data_dir, "model_params"), model_id)


def split_rows(shards: DataFrame, splits=datasets.SPLITS) -> tuple[DataFrame, list[float]]:
    """Images of the wanted splits, as bytes, and the mean of the training images."""
    return datasets.split_images(shards, splits=splits), training_means(shards)


def training_means(shards: DataFrame) -> list[float]:
    """Mean of the training images at each position."""
    return datasets.pixel_means(datasets.split_images(shards, splits=["train"]))


# -- datasets ------------------------------------------------------------------------


def read_image_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded shard rows; rows with a wrong pixel length are reported."""
    shards = _shards(spark, data_dir)
    report = run_dir(spark, "read_image_shards") + "/wrong_length"
    shards.where(F.octet_length("pixels") != 3072).select(
        "image_id", "shard", "row_in_shard", F.octet_length("pixels").alias("n_bytes")
    ).write.mode("error").parquet(report)
    return decode_pixels(shards.select("image_id", "shard", "row_in_shard", "label", "pixels"))


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test split of every valid shard row, by position."""
    rows = datasets.assign_splits(datasets.valid_rows(_shards(spark, data_dir)).drop("pixels"))
    return rows.select("image_id", "split", "label")


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images per split and label."""
    rows = datasets.assign_splits(datasets.valid_rows(_shards(spark, data_dir)).drop("pixels"))
    return datasets.label_counts(rows)


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-position mean of the training images."""
    return datasets.means_table(spark, training_means(_shards(spark, data_dir)))


def center_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split image with the training mean subtracted."""
    rows, means = split_rows(_shards(spark, data_dir))
    return decode_pixels(rows.select("image_id", "split", "label", "pixels"), means=means)


def reorder_channels(spark: SparkSession, data_dir: str, to: str = "last") -> DataFrame:
    """Image features converted to channel-last (or back to channel-first)."""
    images = decode_pixels(_shards(spark, data_dir).select("image_id", "pixels"))
    return datasets.reorder_channels(images, to).select("image_id", "features")


def sample_batch(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """n seeded draws, with replacement, of training images."""
    rows = datasets.assign_splits(datasets.valid_rows(_shards(spark, data_dir)).drop("pixels"))
    return datasets.sample_batch(datasets.train_positions(rows), n, seed).select("draw", "image_id")


def store_dataset(shards: DataFrame, out: str) -> DataFrame:
    """Validate, split, centre and write the model-ready table under ``out``.

    Invalid rows go to a quarantine with the reason; the dataset is
    written partitioned by split, and the training means beside it.
    """
    spark = shards.sparkSession
    datasets.invalid_rows(shards).write.mode("error").parquet(out + "/quarantine")
    rows, means = split_rows(shards)
    datasets.means_table(spark, means).coalesce(1).write.mode("error").parquet(out + "/feature_means")
    kept = [c for c in ("image_id", "shard", "row_in_shard", "split", "label") if c in rows.columns]
    decode_pixels(rows.select(*kept, "pixels"), means=means).write.mode("error").partitionBy("split").parquet(out + "/dataset")
    return spark.read.parquet(out + "/dataset")


def prepare_image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored image shards as a split, centred training dataset."""
    dataset = store_dataset(_shards(spark, data_dir), run_dir(spark, "prepare_image_dataset"))
    return dataset.select("image_id", "split", "label", "features")


def import_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    """A folder of image shard files as a split, centred training dataset.

    Images are numbered from 0: training shards by the number in their name,
    then test shards. Files with other names are ignored.
    """
    out = run_dir(spark, "import_shard_files")
    datasets.number_images(read_shard_files(spark, folder)).write.parquet(out + "/images")
    dataset = store_dataset(spark.read.parquet(out + "/images"), out)
    return dataset.select("image_id", "shard", F.col("row_in_shard").alias("row_in_file"), "split", "label", "features")


# -- the stored network ---------------------------------------------------------------


def extract_features(spark: SparkSession, data_dir: str, layer: str = "hidden") -> DataFrame:
    """Hidden-layer (or pooled) features of every split image under the stored network."""
    rows, means = split_rows(_shards(spark, data_dir))
    return scoring.apply_network(rows, _model(spark, data_dir), out="features", layer=layer, features="pixels", means=means)


def score_examples(spark: SparkSession, data_dir: str, model_id: str = scoring.DEFAULT_MODEL) -> DataFrame:
    """Class scores of every split image; written with the model id."""
    rows, means = split_rows(_shards(spark, data_dir))
    model = _model(spark, data_dir, model_id)
    scored = scoring.apply_network(rows, model, features="pixels", keep=("image_id", "label"), means=means)
    path = run_dir(spark, "score_examples") + "/example_scores"
    scored.select(
        F.col("image_id").alias("example_id"), F.lit(model_id).alias("model_id"), "scores", "label"
    ).write.mode("error").parquet(path)
    return spark.read.parquet(path).select(F.col("example_id").alias("image_id"), "scores")


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and losses of the stored network on the validation and test splits."""
    held_out, means = split_rows(_shards(spark, data_dir), ["validation", "test"])
    scored = scoring.apply_network(held_out, _model(spark, data_dir), features="pixels", keep=("split", "label"), means=means)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.avg((S.argmax("scores") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(S.softmax_loss("scores", "label")).alias("softmax_loss"),
        F.avg(S.hinge_loss("scores", "label")).alias("hinge_loss"),
    )


def parameter_gradients(spark: SparkSession, data_dir: str, reg: float = 0.0) -> DataFrame:
    """Regularised training loss and its gradient for every network parameter."""
    train, means = split_rows(_shards(spark, data_dir), ["train"])
    params = _model(spark, data_dir)
    loss, grads, _ = training.loss_and_gradients(train, params, reg, features="pixels", means=means)
    rows = [
        (n, [int(s) for s in params[n].shape], float(loss), [float(v) for v in grads[n].reshape(-1)])
        for n in network.PARAM_NAMES
    ]
    return spark.createDataFrame(rows, "name STRING, shape ARRAY<INT>, loss DOUBLE, grad ARRAY<DOUBLE>")


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    seed: int = 0,
    batch: int = 100,
    epochs: int = 10,
    rate: float = 0.01,
    reg: float = 0.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Train from seeded small weights; write the best model and the history.

    ``out_dir`` names the job's folder; by default a fresh one. The
    training state is saved there at every evaluation, so rerunning with
    the same folder after a driver failure resumes where it stopped.
    """
    out = out_dir or run_dir(spark, "train_classifier")
    images, means = split_rows(_shards(spark, data_dir), ["train", "validation"])
    start = network.init_params(seed)
    result = training.fit(
        images, means, start, batch=batch, epochs=epochs, rate=rate, reg=reg, seed=seed, state_path=out + "/state"
    )
    scoring.model_rows(spark, result.params, f"convnet_trained_seed{seed}").write.mode("overwrite").parquet(out + "/model")
    datasets.means_table(spark, means).write.mode("overwrite").parquet(out + "/feature_means")
    history = spark.createDataFrame(result.history, HISTORY)
    history.coalesce(1).write.mode("overwrite").parquet(out + "/history")
    return spark.read.parquet(out + "/history")


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    rates: tuple[float, ...] = (0.01, 0.001),
    weight_scales: tuple[float, ...] = (0.001, 0.01),
    seed: int = 0,
    epochs: int = 10,
) -> DataFrame:
    """Train under every combination of starting rate and weight scale; keep the best model.

    All runs see the same batches. The best validation accuracy wins, ties
    going to the smaller rate, then the smaller scale. The winner's weights,
    the training means and the history of every run are written.
    """
    out = run_dir(spark, "tune_classifier")
    images, means = split_rows(_shards(spark, data_dir), ["train", "validation"])
    combinations = sorted(product(rates, weight_scales))
    starts = [(network.init_params(seed, scale=scale), rate) for rate, scale in combinations]
    runs = dict(zip(combinations, training.fit_all(images, means, starts, epochs=epochs, seed=seed)))
    for (rate, scale), run in runs.items():
        history = spark.createDataFrame(run.history, HISTORY)
        history.coalesce(1).write.parquet(f"{out}/history/rate={rate}/weight_scale={scale}")
    # The first of equal runs wins, and they are in ascending order.
    best = max(runs, key=lambda k: -1.0 if runs[k].best_val is None else runs[k].best_val)
    scoring.model_rows(spark, runs[best].params, f"convnet_tuned_seed{seed}").write.parquet(out + "/model")
    datasets.means_table(spark, means).write.parquet(out + "/feature_means")
    rows = [(*k, r.best_val, r.best_iteration, r.history[-1][2], k == best) for k, r in runs.items()]
    return spark.createDataFrame(
        rows, "rate DOUBLE, weight_scale DOUBLE, best_val_acc DOUBLE, best_iteration INT, final_loss DOUBLE, chosen BOOLEAN"
    )


# -- uploaded files ---------------------------------------------------------------------


def read_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, resized files; undecodable files are listed with the reason."""
    decoded = decode_image_files(read_table(spark, data_dir, "image_files"))
    out = run_dir(spark, "read_image_files")
    decoded.write.mode("error").parquet(out + "/decoded")
    stored = spark.read.parquet(out + "/decoded")
    stored.where(F.col("error").isNotNull()).select("path", "error").write.mode("error").parquet(out + "/undecodable")
    return stored.where(F.col("error").isNull()).select("path", "features")


def score_image_files(spark: SparkSession, data_dir: str, model_id: str = scoring.DEFAULT_MODEL) -> DataFrame:
    """Classify uploaded files with the stored network, centred on the
    training mean; predictions are written with the model id."""
    files = read_image_files(spark, data_dir)
    means = training_means(_shards(spark, data_dir))
    scored = scoring.apply_network(files, _model(spark, data_dir, model_id), keep=("path",), means=means)
    result = scored.select("path", S.argmax("scores").alias("prediction"), "scores")
    path = run_dir(spark, "score_image_files") + "/predictions"
    result.withColumn("model_id", F.lit(model_id)).write.mode("error").parquet(path)
    return spark.read.parquet(path).select("path", "prediction", "scores")


def similar_images(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """For each uploaded image the ``k`` stored images that look most alike to the stored network.

    ``out_dir`` (a fresh folder by default) gets the ``index``, which later
    uploads can search, the ``neighbours``, and ``recall``: the share of true
    neighbours found, measured on some uploads.
    """
    out = out_dir or run_dir(spark, "similar_images")
    similar.build_index(extract_features(spark, data_dir), out + "/index")
    files = read_image_files(spark, data_dir)
    means = training_means(_shards(spark, data_dir))
    uploads = scoring.apply_network(files, _model(spark, data_dir), out="hidden", layer="hidden", keep=("path",), means=means)
    uploads.select("path", F.col("hidden").alias("features")).write.mode("error").parquet(out + "/uploads")
    uploads = spark.read.parquet(out + "/uploads")
    similar.search_index(uploads, out + "/index", k).write.mode("error").parquet(out + "/neighbours")
    found = spark.read.parquet(out + "/neighbours")
    similar.measured_recall(uploads, found, out + "/index", k).write.mode("error").parquet(out + "/recall")
    return found
