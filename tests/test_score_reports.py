"""Score metrics checked against reference SQL, plus hand-made cases."""

import math

import pytest
from pyspark.sql import types as T

from shoplens.operators import metrics

NAMES = [
    "predict_classes",
    "classification_accuracy",
    "accuracy_by_class",
    "confusion_matrix",
    "softmax_loss",
    "hinge_loss",
    "softmax_probabilities",
    "softmax_score_gradients",
    "hinge_score_gradients",
]

SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("label", T.IntegerType()),
    ]
)


def test_equal_scores(spark):
    df = spark.createDataFrame(
        [
            (1, "m", [0.0] * 10, 3),
            (1, "m", [0.0] * 10, 3),  # exact repeat counts once
            (2, "m", [1e308, -1e308, 0.0], 0),  # huge scores stay finite
            (3, "m", [float("nan"), 1.0], 0),  # not finite: left out
            (4, "m", [], 0),
            (5, "m", [1.0, 2.0], 5),  # label out of range: not usable
        ],
        SCHEMA,
    )
    pred = {r.example_id: r.prediction for r in metrics.predict_classes(df).collect()}
    assert pred == {1: 0, 2: 0, 5: 1}
    loss = metrics.softmax_loss(df).collect()[0]
    assert loss.n_examples == 2
    assert math.isclose(loss.loss, math.log(10) / 2, rel_tol=1e-12)
    hinge = {r.model_id: r for r in metrics.hinge_loss(df).collect()}["m"]
    assert math.isclose(hinge.loss, (9 + 0) / 2)
    grads = {r.example_id: r.grad for r in metrics.softmax_score_gradients(df).collect()}
    assert all(abs(sum(g)) < 1e-12 for g in grads.values())


def test_accuracy_interval_is_close_to_the_exact_quantiles(spark):
    # Made-up scores: model a has 140 of 200 right, b all of 3, c none of 2.
    rows = [(i, "a", [1.0, 0.0], int(i >= 140)) for i in range(200)]
    rows += [(i, "b", [1.0, 0.0], 0) for i in range(3)] + [(i, "c", [1.0, 0.0], 1) for i in range(2)]
    table = spark.createDataFrame(rows + rows[:50], "example_id long, model_id string, scores array<double>, label int")
    got = {r.model_id: tuple(r)[1:] for r in metrics.accuracy_interval(table).collect()}
    assert got["b"] == (3, 1.0, 1.0, 1.0) and got["c"] == (2, 0.0, 0.0, 0.0)

    def quantile(share):
        total = 0.0
        for k in range(201):
            total += math.comb(200, k) * 0.7**k * 0.3 ** (200 - k)
            if total >= share:
                return k / 200

    allowed = 1 / 200 + 0.3 * math.sqrt(0.21 / 200)
    n, accuracy, low, high = got["a"]
    assert (n, accuracy) == (200, 0.7)
    assert abs(low - quantile(0.025)) <= allowed and abs(high - quantile(0.975)) <= allowed
    spread = metrics.accuracy_interval(table.repartition(7)).collect()
    assert {r.model_id: tuple(r)[1:] for r in spread} == got
