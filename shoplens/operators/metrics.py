"""Evaluation of stored class scores: predictions, accuracy, losses and
score gradients, all as native array expressions.

Input rows are (example_id, model_id, scores, label). Exact repeats of a
row count once; a (example_id, model_id) key is one example. Per-model
example counts, needed by the gradients, come from a grouped count joined
back on model_id (one small row per model) instead of a window over all
of a model's rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import scores as S

KEYS = ["example_id", "model_id"]


def distinct_examples(scored: DataFrame) -> DataFrame:
    """One row per (example_id, model_id); repeated rows are copies."""
    return scored.dropDuplicates(KEYS)


def qualifying(scored: DataFrame) -> DataFrame:
    """Examples whose scores are a non-empty array of finite numbers."""
    return distinct_examples(scored).where(S.finite_scores("scores"))


def usable(scored: DataFrame) -> DataFrame:
    """Qualifying examples whose label indexes one of the scores."""
    return qualifying(scored).where(S.valid_label("scores", "label"))


def predict_classes(scored: DataFrame) -> DataFrame:
    """(example_id, model_id, prediction) for examples with finite scores."""
    return qualifying(scored).select(*KEYS, S.argmax("scores").alias("prediction"))


def softmax_probabilities(scored: DataFrame) -> DataFrame:
    """(example_id, model_id, probs) for examples with finite scores."""
    return qualifying(scored).select(*KEYS, S.softmax("scores").alias("probs"))


def _with_prediction(scored: DataFrame) -> DataFrame:
    return usable(scored).select(
        "model_id", "label", (S.argmax("scores") == F.col("label")).cast("int").alias("hit")
    )


def classification_accuracy(scored: DataFrame) -> DataFrame:
    """Usable examples, correct predictions and accuracy per model."""
    return (
        _with_prediction(scored)
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("n_examples"), F.sum("hit").cast("bigint").alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_examples"))
    )


def accuracy_by_class(scored: DataFrame) -> DataFrame:
    """Usable examples, correct predictions and accuracy per model and label."""
    return (
        _with_prediction(scored)
        .groupBy("model_id", "label")
        .agg(F.count(F.lit(1)).alias("n_examples"), F.sum("hit").cast("bigint").alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n_examples"))
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Usable examples per (model, label, prediction)."""
    return (
        usable(scored)
        .select("model_id", "label", S.argmax("scores").alias("prediction"))
        .groupBy("model_id", "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n_examples"))
    )


def softmax_loss(scored: DataFrame) -> DataFrame:
    """Usable examples and mean cross-entropy per model."""
    return (
        usable(scored)
        .select("model_id", S.softmax_loss("scores", "label").alias("loss"))
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("n_examples"), F.avg("loss").alias("loss"))
    )


def hinge_loss(scored: DataFrame) -> DataFrame:
    """Usable examples and mean hinge loss per model."""
    return (
        usable(scored)
        .select("model_id", S.hinge_loss("scores", "label").alias("loss"))
        .groupBy("model_id")
        .agg(F.count(F.lit(1)).alias("n_examples"), F.avg("loss").alias("loss"))
    )


def _with_model_count(examples: DataFrame) -> DataFrame:
    counts = examples.groupBy("model_id").agg(F.count(F.lit(1)).alias("_n"))
    return examples.join(counts, "model_id", "inner")


def softmax_score_gradients(scored: DataFrame) -> DataFrame:
    """Per-example gradient of the model's mean cross-entropy."""
    ex = _with_model_count(usable(scored))
    return ex.select(*KEYS, S.softmax_gradient("scores", "label", "_n").alias("grad"))


def hinge_score_gradients(scored: DataFrame) -> DataFrame:
    """Per-example gradient of the model's mean hinge loss."""
    ex = _with_model_count(usable(scored))
    return ex.select(*KEYS, S.hinge_gradient("scores", "label", "_n").alias("grad"))


INTERVAL_DRAWS = 20_000


def accuracy_interval(scored: DataFrame, level: float = 0.95, seed: int = 0) -> DataFrame:
    """Accuracy per model with the interval that drawing its examples again gives.

    Of n examples drawn with replacement, the number of right ones follows a
    binomial distribution. So each draw needs the model's two counts only, not
    its examples, and costs the same at any size. The draws of a model depend
    on ``seed`` and its name alone.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for models in batches:
            ends = []
            for name, n, right in zip(models["model_id"], models["n_examples"], models["n_correct"]):
                random = np.random.default_rng([seed, zlib.crc32((name or "").encode())])
                shares = random.binomial(n, right / n, INTERVAL_DRAWS) / n
                ends.append(np.quantile(shares, [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf"))
            low, high = np.array(ends).reshape(-1, 2).T
            accuracy = models["accuracy"]
            yield models[["model_id", "n_examples", "accuracy"]].assign(low=np.minimum(low, accuracy), high=np.maximum(high, accuracy))

    counts = classification_accuracy(scored)
    return counts.mapInPandas(draw, "model_id string, n_examples long, accuracy double, low double, high double")
