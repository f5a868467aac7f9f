"""Nearest images: against a comparison with every image, and on made-up vectors."""

import numpy as np

from shoplens.ml import similar
from shoplens.plans import image_jobs


def test_uploads_find_their_true_neighbours(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    rows = image_jobs.similar_images(spark, sf_dir, out_dir=out).collect()
    stored = {r.image_id: np.array(r.features) for r in image_jobs.extract_features(spark, sf_dir).collect()}
    uploads = {r.path: np.array(r.features) for r in spark.read.parquet(out + "/uploads").collect()}
    found = {path: [] for path in uploads}
    for r in sorted(rows, key=lambda r: (r.path, r["rank"])):
        found[r.path].append((r.distance, r.image_id))
        assert abs(r.distance - np.linalg.norm(stored[r.image_id] - uploads[r.path])) <= 1e-6 * r.distance
    good = 0
    for path, near in found.items():
        assert len(near) == len({i for _, i in near}) == 10 and near == sorted(near)
        limit = sorted(np.linalg.norm(v - uploads[path]) for v in stored.values())[9]
        good += sum(distance <= limit * (1 + 1e-9) for distance, _ in near)
    assert good >= 0.9 * 10 * len(uploads)
    recall = spark.read.parquet(out + "/recall").first()
    assert recall.n_queries == min(50, len(uploads)) and recall.recall >= 0.9


def test_copies_and_few_images(spark, tmp_path, monkeypatch):
    # Made-up vectors: one that 300 images share, in parts of 50 rows, and a few others.
    monkeypatch.setattr(similar, "PART_ROWS", 50)
    monkeypatch.setattr(similar, "BLOCK_QUERIES", 2)
    schema = "image_id long, features array<double>"
    rows = [(i, [1.0, 2.0]) for i in range(300)] + [(1000, [5.0, 2.0]), (1001, [5.0, 3.0]), (1002, [9.0, 9.0])]
    similar.build_index(spark.createDataFrame(rows, schema).repartition(5), str(tmp_path / "index"))
    queries = spark.createDataFrame([(f"q{i}", [1.0, 2.0]) for i in range(5)] + [("far", [5.0, 2.5])], "path string, features array<double>")
    got = similar.search_index(queries, str(tmp_path / "index"), k=3).collect()
    for i in range(5):
        assert sorted((r["rank"], r.image_id, r.distance) for r in got if r.path == f"q{i}") == [(1, 0, 0.0), (2, 1, 0.0), (3, 2, 0.0)]
    assert [r.image_id for r in sorted(got, key=lambda r: r["rank"]) if r.path == "far"][:2] == [1000, 1001]
    similar.build_index(spark.createDataFrame(rows[-2:], schema), str(tmp_path / "two"))
    assert similar.search_index(queries, str(tmp_path / "two"), k=3).count() == 12
    similar.build_index(spark.createDataFrame([], schema), str(tmp_path / "none"))
    assert similar.search_index(queries, str(tmp_path / "none")).count() == 0
