"""Nearest images by feature vector, through an inverted-file index.

The index deals all vectors to cells around centres and keeps them there as
one byte per value. A search looks into the cells nearest to each query only,
ranks what it finds by the compressed vectors, and settles the best of them on
the full vectors. Centres are learnt on at most SAMPLE vectors; every vector is
indexed. Cells are stored in parts of bounded size, and queries are dealt to
blocks, so a cell that holds a third of the images is shared by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 1 << 17
MOST_CELLS = 4096
PROBES = 16
PART_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 12
#: Candidates kept by compressed distance for each wanted neighbour.
SPARE = 4


def build_index(vectors: DataFrame, folder: str, seed: int = 0) -> None:
    """Index ``vectors`` (image_id, features) under ``folder``, for any later search."""
    spark = vectors.sparkSession
    vectors.select("image_id", "features").write.mode("error").parquet(folder + "/vectors")
    vectors = spark.read.parquet(folder + "/vectors")
    count = vectors.count()
    width = vectors.select(F.max(F.size("features"))).first()[0] or 0
    ends = [F.array(*[f(F.get("features", F.lit(i))) for i in range(width)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    vectors.agg(*ends).write.parquet(folder + "/ranges")
    low, step = value_steps(spark, folder)

    draw = F.pmod(F.xxhash64("image_id", F.lit(seed)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, SAMPLE / max(count, 1)))
    drawn = vectors.where(draw).select(array_to_vector("features").alias("features")).persist()
    cells = min(MOST_CELLS, max(2, int(count**0.5)))
    centers = KMeans(k=cells, seed=seed, maxIter=10).fit(drawn).clusterCenters() if count else []
    drawn.unpersist()
    rows = [(i, [float(v) for v in c]) for i, c in enumerate(centers)]
    spark.createDataFrame(rows, "cell int, center array<double>").write.parquet(folder + "/centers")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["features"])
            codes = np.rint((x - low) / step).astype(np.uint8)
            yield pd.DataFrame({"image_id": batch["image_id"], "cell": nearest_cells(x, centers, 1)[:, 0], "code": [c.tobytes() for c in codes]})

    vectors.mapInPandas(place, "image_id long, cell int, code binary").write.parquet(folder + "/placed")
    placed = spark.read.parquet(folder + "/placed")
    placed = in_parts(placed, "cell", "image_id", PART_ROWS, "part").select("cell", "part", "image_id", "code")
    placed.repartition("cell", "part").sortWithinPartitions("cell", "part").write.parquet(folder + "/lists")


def in_parts(rows: DataFrame, group: str, key: str, most: int, name: str) -> DataFrame:
    """Add the part of its ``group`` that a row is dealt to by ``key``; only groups of ``most`` rows or more have several."""
    parts = rows.groupBy(group).agg(F.floor(F.count("*") / most + 1).alias("_parts"))
    return rows.join(F.broadcast(parts), group).withColumn(name, F.pmod(F.xxhash64(key), "_parts").cast("int")).drop("_parts")


def value_steps(spark: SparkSession, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Lowest value of each feature, and the step that one of 256 levels stands for."""
    row = spark.read.parquet(folder + "/ranges").first()
    low, high = (np.array([v if v is not None else 0.0 for v in side]) for side in (row.low, row.high))
    return low, np.where(high > low, (high - low) / 255, 1.0)


def nearest_cells(x: np.ndarray, centers: list[np.ndarray], n: int) -> np.ndarray:
    """The ``n`` cells closest to each vector, the closest first."""
    c = np.stack(centers)
    distance = (c**2).sum(1) - 2 * x @ c.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n].astype(np.int32)


def closest(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and squared distances of the ``n`` nearest vectors for each query; of copies the lowest ids."""
    out = []
    for q in queries:
        distance = ((vectors - q) ** 2).sum(1)
        if len(ids) > n:
            limit = np.partition(distance, n - 1)[n - 1]
            near = np.flatnonzero(distance <= limit)
            near = near[np.lexsort((ids[near], distance[near]))][:n]
        else:
            near = slice(None)
        out.append((ids[near], distance[near]))
    return out


def squared_distance(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, d: total + d)


def ranked(found: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(path, rank, image_id, distance): the ``k`` nearest of the found images on their full vectors."""
    full = found.join(vectors.withColumnRenamed("features", "other"), "image_id")
    measured = full.select("path", "image_id", F.sqrt(squared_distance("features", "other")).alias("distance"))
    order = Window.partitionBy("path").orderBy("distance", "image_id")
    return measured.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("path", "rank", "image_id", "distance")


def search_index(queries: DataFrame, folder: str, k: int = 10, probes: int = PROBES) -> DataFrame:
    """The ``k`` indexed images nearest to each query (path, features); equal distances go by image_id."""
    spark = queries.sparkSession
    centers = [np.array(r.center) for r in spark.read.parquet(folder + "/centers").orderBy("cell").collect()]
    low, step = value_steps(spark, folder)
    if not centers:
        return queries.select("path", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("image_id"), F.lit(0.0).alias("distance")).limit(0)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cell"] = list(nearest_cells(np.stack(batch["features"]), centers, probes))
            yield batch

    lists = spark.read.parquet(folder + "/lists")
    visits = queries.select("path", "features").mapInPandas(visit, "path string, features array<double>, cell array<int>")
    visits = visits.select("path", "features", F.explode("cell").alias("cell"))
    visits = in_parts(visits, "cell", "path", BLOCK_QUERIES, "block")
    visits = visits.join(lists.select("cell", "part").distinct(), "cell")
    asked = lists.join(visits.select("cell", "part", "block").distinct(), ["cell", "part"])

    def look(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(wanted):
            return pd.DataFrame({"path": [], "image_id": [], "about": []})
        codes = np.frombuffer(b"".join(own["code"]), np.uint8).reshape(len(own), -1)
        found = closest(np.stack(wanted["features"]), low + step * codes, own["image_id"].to_numpy(), SPARE * k)
        return pd.DataFrame({"path": wanted["path"], "image_id": [f[0] for f in found], "about": [f[1] for f in found]})

    key = ["cell", "part", "block"]
    # Both sides stem from the lists, so one gets columns of its own.
    asked = asked.select(*[F.col(c).alias(c) for c in (*key, "image_id", "code")])
    found = asked.groupBy(*key).cogroup(visits.groupBy(*key)).applyInPandas(look, "path string, image_id array<long>, about array<double>")
    # Full vectors are fetched only for the best of all cells together.
    near = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("about", "image_id"))))
    best = found.groupBy("path").agg(F.slice(near, 1, SPARE * k).alias("near")).select("path", F.explode("near.image_id").alias("image_id"))
    return ranked(best.join(queries.select("path", "features"), "path"), spark.read.parquet(folder + "/vectors"), k)


def measured_recall(queries: DataFrame, result: DataFrame, folder: str, k: int = 10, n: int = 50) -> DataFrame:
    """Share of true neighbours in a search's result, for ``n`` of its queries compared with every image.

    Returns one row: n_queries and recall. A listed image counts if it is no
    farther away than the query's true k-th nearest.
    """
    vectors = queries.sparkSession.read.parquet(folder + "/vectors")
    some = [(r.path, np.array(r.features)) for r in queries.orderBy(F.xxhash64("path")).limit(n).collect()]

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, ids = np.stack(batch["features"]), batch["image_id"].to_numpy()
            for (path, _), (found, _) in zip(some, closest(np.array([q for _, q in some]), x, ids, k)):
                yield pd.DataFrame({"path": path, "image_id": found})

    found = vectors.mapInPandas(nearest, "path string, image_id long").join(queries.select("path", "features"), "path")
    true = ranked(found, vectors, k).groupBy("path").agg(F.max("distance").alias("limit"), F.count("*").alias("wanted"))
    good = F.count_if(F.col("distance") <= F.col("limit") * (1 + 1e-9)).alias("good")
    counted = true.join(result, "path", "left").groupBy("path", "wanted").agg(good)
    return counted.agg(F.count("*").alias("n_queries"), F.try_divide(F.sum("good"), F.sum("wanted")).alias("recall"))
