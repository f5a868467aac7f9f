"""A document quality score learnt from preference pairs.

Bradley-Terry model: the chance that one document is preferred to another is
the logistic function of the difference of their scores. Scores are linear in
features of the text's form, so training is logistic regression on feature
differences of (good, poor) pairs. All labelled documents take part: they are
dealt to blocks by hash, each block is fitted in its own task, and the weights
are averaged. A quantile of the scores of the labelled documents, at the share
of poor ones, becomes the threshold 0.5.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import pieces, read_documents
from shoplens.session import ship_package

#: Labelled documents that are fitted together, on average.
BLOCK_DOCUMENTS = 6_000
#: Levels of a score between 0 and 1 that are told apart when its threshold is set.
LEVELS = 1 << 16
PAIRS_PER_DOCUMENT = 8
#: Punctuation marks that count as classes of their own.
MARKS = b".,;:!?'\"()-_/|#$%&*+=<>@[]{}"
CLASSES = 7 + len(MARKS)


def byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: other, small, capital, digit, blank, line end, beyond ASCII, then the marks."""
    out = np.zeros(256, np.int64)
    out[ord("a") : ord("z") + 1] = 1
    out[ord("A") : ord("Z") + 1] = 2
    out[ord("0") : ord("9") + 1] = 3
    out[[9, 32]] = 4
    out[[10, 13]] = 5
    out[128:] = 6
    out[list(MARKS)] = 7 + np.arange(len(MARKS))
    return out


def text_features(text: str | None, classes: np.ndarray) -> np.ndarray:
    """What a text's form says: pairs of neighbouring character classes, length, word length, repetition."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    own = classes[np.frombuffer(raw, np.uint8)]
    pairs = np.bincount(own[:-1] * CLASSES + own[1:], minlength=CLASSES**2) if len(own) > 1 else np.zeros(CLASSES**2)
    words = (text or "").split()
    n = max(len(words), 1)
    squeezed = len(zlib.compress(raw, 1)) / (len(raw) + 20)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    lengths = len(raw) / n
    form = [np.log1p(len(words)) / 10, np.log1p(lengths) / 3, squeezed, len(set(words)) / n, again, float(not words)]
    return np.concatenate([np.sqrt(pairs / max(len(own), 1)), form]).astype(np.float32)


@dataclass
class QualityModel:
    """score = logistic(scale * (features . weights - threshold))"""

    weights: np.ndarray
    threshold: float
    scale: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * (features @ self.weights - self.threshold), -30, 30)))


def fit_pairs(features: np.ndarray, good: np.ndarray, ridge: float = 1e-3, rounds: int = 300, seed: int = 5) -> QualityModel:
    """Fit scores to preferences of every good document over poor ones.

    Each document of the larger class meets PAIRS_PER_DOCUMENT random ones of
    the other. Without both classes all scores are 0.5.
    """
    up, down = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(up) or not len(down):
        return QualityModel(np.zeros(features.shape[1]), 0.0, 0.0)
    random = np.random.default_rng(seed)
    n = max(len(up), len(down)) * PAIRS_PER_DOCUMENT
    better, worse = random.permutation(np.resize(up, n)), random.permutation(np.resize(down, n))
    x = features.astype(np.float64)
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 4.0
    for _ in range(rounds):
        score = x @ weights
        miss = 1 / (1 + np.exp(np.clip(score[better] - score[worse], -30, 30)))
        pull = np.bincount(better, miss, len(x)) - np.bincount(worse, miss, len(x))
        speed = 0.9 * speed + x.T @ pull / n - ridge * weights
        weights = weights + rate * speed
    score = x @ weights
    ordered = np.sort(score)
    cut = len(down)
    threshold = (ordered[cut - 1] + ordered[min(cut, len(ordered) - 1)]) / 2
    spread = np.mean(np.abs(score - threshold)) + 1e-9
    return QualityModel(weights, float(threshold), float(2 / spread))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels are kept for evaluation."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_blocks(rows: DataFrame, most: int) -> DataFrame:
    """(n, weights, threshold, scale) of the models fitted within each partition of ``rows`` (_id, _good, _text).

    A partition is cut into blocks of ``most`` rows, so one that holds many
    copies of an id needs no more memory. Blocks without both classes give none.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = byte_classes()
        block: list[tuple[int, int, bytes]] = []
        for batch in pieces(batches):
            for doc, good, text in zip(*(column.to_pylist() for column in batch.columns)):
                block.append((doc, good, text_features(text, classes).tobytes()))
                if len(block) == most:
                    yield from fitted(block)
                    block = []
        yield from fitted(block)

    def fitted(block: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        block.sort()
        good = np.array([row[1] == 1 for row in block], bool)
        if good.any() and not good.all():
            model = fit_pairs(np.stack([np.frombuffer(row[2], np.float32) for row in block]), good)
            row = {"n": len(block), "weights": model.weights.tolist(), "threshold": model.threshold, "scale": model.scale}
            yield pa.RecordBatch.from_pylist([row])

    return rows.select("_id", "_good", "_text").mapInArrow(fit, "n long, weights array<double>, threshold double, scale double")


def train_quality(docs: DataFrame, labels: DataFrame, block: int = BLOCK_DOCUMENTS) -> QualityModel:
    """Fit a model to all labelled documents that are not held out.

    About ``block`` documents are fitted together. Labels other than 0 and 1 are ignored.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out())
    usable = usable.select(F.col("doc_id").cast("long").alias("_id"), F.col("quality").cast("int").alias("_good"))
    texts = docs.where(~held_out()).select(F.col("doc_id").cast("long").alias("_id"), F.col("text").alias("_text"))
    blocks = usable.count() // block + 1
    # Both sides are dealt alike, so the join moves each text once and its partitions are the blocks.
    rows = texts.repartition(blocks, "_id").join(usable.repartition(blocks, "_id").hint("merge"), "_id")
    found = sorted(fit_blocks(rows, 2 * block).collect())
    if not found:
        return QualityModel(np.zeros(CLASSES**2 + 6), 0.0, 0.0)
    weights, threshold, scale = (np.average([r[i] for r in found], axis=0, weights=[r.n for r in found]) for i in (1, 2, 3))
    model = QualityModel(weights, float(threshold), float(scale))
    return model if len(found) == 1 else with_threshold(model, docs.where(~held_out()), usable)


def with_threshold(model: QualityModel, docs: DataFrame, usable: DataFrame) -> QualityModel:
    """``model`` with the threshold at the share of poor ones among all labelled documents (_id, _good)."""
    scored = quality_scores(docs, model).join(usable, F.col("doc_id") == F.col("_id"))
    level = F.floor(F.col("score") * LEVELS).alias("level")
    counted = scored.groupBy(level).agg(
        F.count("*").alias("n"), F.count_if(F.col("_good") == 0).alias("poor"), F.min("score").alias("low"), F.max("score").alias("high")
    )
    rows = sorted(counted.collect())
    n, poor = np.array([r.n for r in rows]), sum(r.poor for r in rows)
    # Scores as multiples of the model's scale, counted from its threshold.
    low, high = (np.log(x) - np.log1p(-x) for x in np.array([(r.low, r.high) for r in rows]).T)
    upto = np.cumsum(n)

    def ranked(i: int) -> float:
        at = int(np.searchsorted(upto, i, side="right"))
        return high[at] if i == upto[at] - 1 else low[at] if i == upto[at] - n[at] else (low[at] + high[at]) / 2

    cut = (ranked(max(poor - 1, 0)) + ranked(min(poor, int(upto[-1]) - 1))) / 2
    spread = np.average(np.abs((low + high) / 2 - cut), weights=n) + 1e-9
    return QualityModel(model.weights, float(model.threshold + cut / model.scale), float(model.scale * 2 / spread))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row; the score needs the text alone. Null counts as an empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = byte_classes()
        for batch in pieces(batches):
            own = np.stack([text_features(x.as_py(), classes) for x in batch.column(1)])
            yield pa.record_batch([batch.column(0), pa.array(model.scores(own))], names=["doc_id", "score"])

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents of a folder, learnt from its ``labels`` table."""
    docs = read_documents(spark, data_dir)
    model = train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    predicted = (F.col("score") >= 0.5).cast("int")
    return quality_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below 0.5, all columns as they are."""
    ship_package(docs.sparkSession)
    model = train_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = byte_classes()
        for batch in pieces(batches):
            own = np.stack([text_features(x.as_py(), classes) for x in batch.column("text")])
            yield batch.filter(pa.array(model.scores(own) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
