"""Image datasets, the network arithmetic and the Spark jobs around it."""

import math
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.ml import datasets
from shoplens.plans import image_jobs

WITH_SQL = [
    "split_dataset",
    "label_counts",
    "feature_means",
    "center_features",
    "prepare_image_dataset",
    "read_image_shards",
    "reorder_channels",
    "score_examples",
    "extract_features",
    "evaluate_classifier",
]


def _train_rows(spark, sf_dir):
    return image_jobs.split_rows(spark.read.parquet(f"{sf_dir}/image_shards.parquet"), ["train", "validation"])


def test_sample_batch_exact_size_and_uniform(spark, sf_dir):
    rows = datasets.assign_splits(datasets.valid_rows(spark.read.parquet(f"{sf_dir}/image_shards.parquet")).drop("pixels"))
    train = datasets.train_positions(rows)
    t = train.count()
    n = 100_000
    draws = datasets.sample_batch(train, n, seed=11)
    again = datasets.sample_batch(train.repartition(3), n, seed=11)
    assert draws.count() == n
    assert draws.select("draw").distinct().count() == n
    assert draws.exceptAll(again).count() == 0
    # Any fixed set of rows gets its share of draws within 0.01.
    ids = sorted(r.image_id for r in train.collect())
    half = set(ids[: t // 2])
    share = draws.where(F.col("image_id").isin(list(half))).count() / n
    assert abs(share - len(half) / t) < 0.01


def _png(pixels: np.ndarray, colour: int, filters) -> bytes:
    """A small PNG made up for the test, one filter type per row."""
    h, w = pixels.shape[:2]
    bpp = pixels.shape[2] if pixels.ndim == 3 else 1
    raw = pixels.reshape(h, w * bpp).astype(np.int32)
    out = bytearray()
    prev = np.zeros(w * bpp, dtype=np.int32)
    for y in range(h):
        kind = filters[y % len(filters)]
        line = raw[y]
        left = np.concatenate([np.zeros(bpp, dtype=np.int32), line[:-bpp]])
        ul = np.concatenate([np.zeros(bpp, dtype=np.int32), prev[:-bpp]])
        if kind == 0:
            f = line
        elif kind == 1:
            f = line - left
        elif kind == 2:
            f = line - prev
        elif kind == 3:
            f = line - (left + prev) // 2
        else:
            p = left + prev - ul
            pa, pb, pc = abs(p - left), abs(p - prev), abs(p - ul)
            f = line - np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, prev, ul))
        out.append(kind)
        out.extend((f % 256).astype(np.uint8).tobytes())
        prev = line

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    head = struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(bytes(out))) + chunk(b"IEND", b"")


def test_training_history(spark, sf_dir):
    hist = image_jobs.train_classifier(spark, sf_dir, seed=3, epochs=2)
    rows = sorted(hist.collect(), key=lambda r: r.iteration)
    assert abs(rows[0].loss - math.log(10)) < 0.01
    assert rows[0].val_acc is not None and rows[-1].val_acc is not None
    assert [r.iteration for r in rows] == list(range(1, len(rows) + 1))


def test_stored_batches_are_the_drawn_ones(spark, sf_dir):
    rows, _ = _train_rows(spark, sf_dir)
    positions = datasets.train_positions(rows)
    t = positions.count()
    train = rows.where("split = 'train'").select("image_id", "label")
    batches = datasets.drawn_batches(positions, train, 3, 5, 40, 2, t)
    for step in (3, 4, 5):
        want = datasets.sample_batch(positions, 40, 2 * 1_000_003 + step, t).select("draw", "image_id")
        got = batches.where(F.col("step") == step).select(F.col("draw").cast("int"), "image_id")
        assert got.count() == 40 and got.exceptAll(want).count() == 0


def test_splits_by_comparison_equal_ranks(spark, monkeypatch):
    # Made-up rows: gaps, shards out of order, blocks of three rows.
    monkeypatch.setattr(datasets, "BLOCK_ROWS", 3)
    rows = [(i * 7 % 97, f"{kind}_batch_{k}", i * 2) for kind in ("data", "test") for k in (10, 2, 1) for i in range(9)]
    images_ = spark.createDataFrame(rows, "image_id BIGINT, shard STRING, row_in_shard INT")
    ranked = datasets.with_positions(images_).collect()
    for sizes in ((0, 4, 1), (5, 0, 27), (20, 7, 0), (27, 3, 99)):
        want = set()
        for r in ranked:
            if r.kind == "data" and r.pos < sizes[0] + sizes[1]:
                want.add((r.shard, r.row_in_shard, "train" if r.pos < sizes[0] else "validation"))
            if r.kind == "test" and r.pos < sizes[2]:
                want.add((r.shard, r.row_in_shard, "test"))
        got = {(r.shard, r.row_in_shard, r.split) for r in datasets.assign_splits(images_, *sizes).collect()}
        assert got == want


def test_shard_files_become_a_dataset(spark, tmp_path):
    import pickle

    rng = np.random.default_rng(4)
    # Made-up shard files; one has no number, one another name.
    sizes = {"data_batch_10": 3, "data_batch_2": 60, "test_batch": 12, "readme": 2}
    data = {}
    for name, n in sizes.items():
        data[name] = rng.integers(0, 256, size=(n, 3072)).astype(np.uint8)
        (tmp_path / name).write_bytes(pickle.dumps({"data": data[name], "labels": [i % 10 for i in range(n)]}))
    rows = sorted(image_jobs.import_shard_files(spark, str(tmp_path)).collect())
    assert [r.image_id for r in rows] == list(range(65))
    assert [r.split for r in rows] == ["train"] * 61 + ["validation"] * 2 + ["test"] * 2
    assert (rows[60].shard, rows[60].row_in_file) == ("data_batch_10", 0)
    mean = np.concatenate([data["data_batch_2"], data["data_batch_10"][:1]]).mean(axis=0)
    assert np.allclose(rows[63].features, data["test_batch"][0] - mean)


def test_tuning_keeps_the_best_run(spark, tiny_dir):
    rows = image_jobs.tune_classifier(spark, tiny_dir, rates=(0.01, 0.001), weight_scales=(0.01,), epochs=1).collect()
    assert [(r.rate, r.weight_scale) for r in rows] == [(0.001, 0.01), (0.01, 0.01)]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].best_val_acc == max(r.best_val_acc for r in rows)


def test_training_resumes_from_saved_state(spark, sf_dir, tmp_path):
    full = sorted(image_jobs.train_classifier(spark, sf_dir, seed=5, epochs=3, out_dir=str(tmp_path / "a")).collect())
    # Stop after the first epoch: keep only the first saved state, then rerun.
    first = image_jobs.train_classifier(spark, sf_dir, seed=5, epochs=1, out_dir=str(tmp_path / "b"))
    assert first.count() >= 1
    resumed = sorted(image_jobs.train_classifier(spark, sf_dir, seed=5, epochs=3, out_dir=str(tmp_path / "b")).collect())
    assert len(resumed) == len(full)
    for a, b in zip(full, resumed):
        assert a.iteration == b.iteration and abs(a.loss - b.loss) < 1e-9
    with pytest.raises(ValueError, match="other settings"):
        image_jobs.train_classifier(spark, sf_dir, seed=6, epochs=3, out_dir=str(tmp_path / "b"))
