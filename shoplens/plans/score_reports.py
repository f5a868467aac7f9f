"""Jobs over the stored class scores of a batch-inference run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import metrics
from shoplens.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "example_scores")


def predict_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best class of every stored example with finite scores."""
    return metrics.predict_classes(_scores(spark, data_dir))


def softmax_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every stored example with finite scores."""
    return metrics.softmax_probabilities(_scores(spark, data_dir))


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model."""
    return metrics.classification_accuracy(_scores(spark, data_dir))


def accuracy_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class recall per model."""
    return metrics.accuracy_by_class(_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted class per model."""
    return metrics.confusion_matrix(_scores(spark, data_dir))


def softmax_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy per model."""
    return metrics.softmax_loss(_scores(spark, data_dir))


def hinge_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean multiclass hinge loss (margin 1) per model."""
    return metrics.hinge_loss(_scores(spark, data_dir))


def softmax_score_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the mean cross-entropy with respect to each example's scores."""
    return metrics.softmax_score_gradients(_scores(spark, data_dir))


def hinge_score_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient of the mean hinge loss with respect to each example's scores."""
    return metrics.hinge_score_gradients(_scores(spark, data_dir))


def accuracy_interval(spark: SparkSession, data_dir: str, level: float = 0.95, seed: int = 0) -> DataFrame:
    """How far each model's accuracy can be trusted: an interval from drawing its examples again."""
    return metrics.accuracy_interval(_scores(spark, data_dir), level, seed)
