"""Near copies: MinHash bands, sequential Bayesian verification, exact confirmation.

Documents with one set of word shingles form a class. Classes that agree in a
whole band of their MinHash signature are candidates. Their signatures are
compared batch by batch, and a pair is given up as soon as the posterior
chance that it is similar enough falls below the accepted miss probability.
The pairs left are decided on their full sets.

In a bucket, classes are first compared with a hub only. Once links have
joined most of them to components, only pairs from different components are
left. Shingles that no other class has bound how similar a pair can be; all
pairs that may still be similar enough are compared. So a group of thousands
of near copies needs few comparisons for each member, and no component is
split.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.tables import keep_rows, pieces, read_documents, stored
from shoplens.session import scratch_dir, shared_dir, ship_package, shuffles_removed

SHINGLE_WORDS = 5
PERCENT = 75
BANDS = 32
BAND_ROWS = 4
HASHES = BANDS * BAND_ROWS
BATCH = 32
MISS_PROBABILITY = 1e-6
HUB_ROUNDS = 3
#: Classes compared with one copy of a hub's set in one go.
HUB_SHARE = 256
#: Sets of one group that are kept together when all its pairs are compared, and what each counts at least.
TILE_BYTES = 4 << 20
LEAST_BYTES = 2048


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case.

    With fewer words than a shingle has, the whole sequence counts as one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = (joined ^ hashes[i : i + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


def hash_factors(seed: int = 11) -> np.ndarray:
    """One odd 64-bit factor for each hash of a signature."""
    return np.random.default_rng(seed).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of each hash function over a set."""
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 2048):
        values = (shingles[start : start + 2048, None] * factors) >> np.uint64(32)
        low = np.minimum(low, values.min(0).astype(np.uint32))
    return low


def least_matches(percent: int = PERCENT, miss: float = MISS_PROBABILITY) -> list[int]:
    """For each batch end, the fewest agreeing hashes that keep a pair.

    With a uniform prior, the chance that the similarity is at least t after
    m of n hashes agreed is that of at most m successes in n + 1 trials at t.
    """
    t = percent / 100
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def described(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, digest, signature) of every row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = hash_factors()
        for batch in pieces(batches):
            sets = [shingle_set(x.as_py()) for x in batch.column(1)]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([signature(s, factors).tobytes() if len(s) else b"" for s in sets], pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "signature"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, signature binary")


def still_likely(a: np.ndarray, b: np.ndarray, needed: list[int]) -> np.ndarray:
    """Places of the signature pairs that keep enough agreement, batch by batch of their hashes."""
    alive = np.arange(len(a))
    agreed = np.zeros(len(a), np.int64)
    for step, least in enumerate(needed):
        part = slice(step * BATCH, (step + 1) * BATCH)
        agreed[alive] += (a[alive, part] == b[alive, part]).sum(1)
        alive = alive[agreed[alive] >= least]
    return alive


def signatures(column: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(-1, HASHES)


def similar_enough(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles share enough of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= PERCENT * (len(a) + len(b) - shared)


def likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) that sequential comparison of their signatures keeps."""
    needed = least_matches()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 8192):
            alive = still_likely(signatures(batch.column(2).to_pylist()), signatures(batch.column(3).to_pylist()), needed)
            yield batch.select([0, 1]).take(pa.array(alive))

    signed = classes.select("class_id", "signature")
    left = signed.select(F.col("class_id").alias("a"), F.col("signature").alias("a_signature"))
    right = signed.select(F.col("class_id").alias("b"), F.col("signature").alias("b_signature"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "a_signature", "b_signature")
    return joined.mapInArrow(compare, "a long, b long")


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets share enough of their union.

    The set of ``a`` travels once for each HUB_SHARE or so of its partners,
    and a task holds one such set at a time.
    """
    busy = pairs.groupBy("a").agg(F.ceil(F.count("*") / HUB_SHARE).alias("shares")).where("shares > 1")
    salt = F.pmod(F.xxhash64("b"), F.coalesce("shares", F.lit(1))).alias("salt")
    salted = pairs.join(busy, "a", "left").select("a", "b", salt)
    hubs = salted.select("a", "salt", F.lit(None).cast("long").alias("b")).distinct()
    wanted = salted.select("a", "salt", "b").union(hubs).withColumn("class_id", F.coalesce("b", "a"))
    rows = wanted.join(sets, "class_id").select("a", "salt", "b", "shingles")
    ordered = rows.repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = np.zeros(0, np.uint64)
        for batch in pieces(batches):
            links = []
            for a, b, shingles in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                own = np.frombuffer(shingles.as_buffer(), np.uint64)
                if b is None:
                    hub = own.copy()
                    continue
                if similar_enough(hub, own):
                    links.append((a, b))
            columns = list(zip(*links)) or [(), ()]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return ordered.mapInArrow(confirm, "a long, b long")


def tiled_links(members: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between the components that similar classes in a common bucket belong to.

    ``members`` holds class_id, bucket, component, size and common. The
    classes that buckets connect are dealt to tiles of bounded size, and a
    task compares two tiles. So a class travels once for each tile in which it
    has partners, and pairs never become rows. Only classes of different
    components are compared, until a link joins theirs.
    """
    # One link from each member to the first of its bucket connects what all pairs would.
    stars = members.join(members.groupBy("bucket").agg(F.min("class_id").alias("b")), "bucket").select(F.col("class_id").alias("a"), "b")
    groups = connected_components(stars).select(F.col("id").alias("class_id"), F.col("component").alias("group"))
    sized = members.drop("bucket").distinct().join(groups, "class_id").checkpoint()
    tiles = sized.groupBy("group").agg(F.ceil(F.sum(8 * F.col("size") + LEAST_BYTES) / TILE_BYTES).alias("tiles"))
    tile = F.pmod(F.xxhash64("class_id"), F.col("tiles")).alias("tile")
    nodes = sized.join(tiles, "group").select("group", "class_id", "component", "size", "common", tile).checkpoint()

    placed = members.select("class_id", "bucket").join(nodes.select("class_id", "group", "component", "tile"), "class_id")
    facing = placed.groupBy("bucket", F.col("tile").alias("other")).agg(F.min("component").alias("first"), F.max("component").alias("last"))
    met = placed.join(facing, "bucket").where("component != first or component != last")
    key = ["group", "low", "high"]
    wanted = met.select("group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "class_id").distinct()
    described = wanted.join(nodes.drop("group"), "class_id").join(classes.select("class_id", "signature"), "class_id").join(sets, "class_id")
    needed = least_matches()

    def decide(own: pa.Table) -> pa.Table:
        ids, component, size, common, tile = (own[c].to_numpy() for c in ("class_id", "component", "size", "common", "tile"))
        marks = signatures(own["signature"].to_pylist())
        bands = marks.reshape(-1, BANDS, BAND_ROWS)
        shingles = [np.frombuffer(x, np.uint64) for x in own["shingles"].to_pylist()]
        two_tiles = own["low"][0] != own["high"][0]
        _, first, place = np.unique(component, return_index=True, return_inverse=True)
        above, links = first[place].tolist(), []

        def top(i: int) -> int:
            while above[i] != i:
                above[i] = i = above[above[i]]
            return i

        for i in range(len(ids)):
            most = np.minimum(common[i], common[i + 1 :])
            able = (component[i + 1 :] != component[i]) & (100 * most >= PERCENT * (size[i] + size[i + 1 :] - most))
            if two_tiles:
                able &= tile[i + 1 :] != tile[i]
            others = i + 1 + np.flatnonzero(able)
            others = others[(bands[others] == bands[i]).all(2).any(1)]
            others = others[still_likely(marks[others], np.broadcast_to(marks[i], (len(others), HASHES)), needed)]
            for j in others.tolist():
                if top(i) != top(j) and similar_enough(shingles[i], shingles[j]):
                    above[top(i)] = top(j)
                    links.append((ids[i], ids[j]))
        columns = list(zip(*links)) or [(), ()]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b"])

    return described.groupBy(*key).applyInArrow(decide, "a long, b long")


def shared_sizes(sets: DataFrame) -> DataFrame:
    """(class_id, size, common): shingles of each class, and those that another class in ``sets`` has too.

    Two sets share at most the smaller ``common``. Copies with many edits of
    their own are thereby known to be too far from all others. Classes that
    cannot be linked with anything are left out.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            own = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(x) for x in own])
            yield pa.record_batch([pa.array(ids), pa.array(np.concatenate(own))], names=["class_id", "shingle"])

    rows = sets.select("class_id", "shingles").mapInArrow(spread, "class_id long, shingle long")
    single = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class_id").alias("class_id")).where("n = 1")
    alone = single.groupBy("class_id").agg(F.count("*").alias("alone"))
    size = (F.octet_length("shingles") / 8).cast("long")
    sized = sets.select("class_id", size.alias("size")).join(alone, "class_id", "left")
    sized = sized.select("class_id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("common"))
    return sized.where(100 * F.col("common") >= PERCENT * F.col("size"))


def class_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(class_id, component) of all classes that are near copies of others."""
    with scratch_dir(docs.sparkSession, "near_dedup") as folder:
        return links_within(docs, classes, folder)


def links_within(docs: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """``class_links``, with buckets and sets kept in ``folder`` while they are needed."""
    width = 4 * BAND_ROWS
    keys = F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + i * width, width)) for i in range(BANDS)])
    bands = classes.select("class_id", F.explode(keys).alias("bucket"))
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(bands.join(shared, "bucket"), "buckets", folder)

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingle_set(x.as_py()).tobytes() for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], names=["class_id", "shingles"])

    candidates = members.select("class_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), F.col("text").alias("text"))
    found = texts.join(candidates, "class_id", "left_semi").mapInArrow(sets_of, "class_id long, shingles binary")
    sets = stored(found.dropDuplicates(["class_id"]), "sets", folder)

    labels = candidates.withColumn("component", F.col("class_id")).checkpoint()
    tested = None
    for turn in range(HUB_ROUNDS):
        placed, open_buckets = unjoined(members, labels, turn)
        pairs = placed.join(open_buckets, "bucket").where("component != own").select("a", F.col("class_id").alias("b"))
        # The class with the lower hash plays the hub, so most pairs of a group share it.
        ordered = F.array_sort(F.array(*[F.struct(F.xxhash64(c, F.lit(turn)).alias("place"), F.col(c).alias("id")) for c in "ab"]))
        pairs = pairs.select(ordered.alias("pair")).select(F.col("pair")[0]["id"].alias("a"), F.col("pair")[1]["id"].alias("b")).distinct()
        name = F.struct(F.least("a", "b"), F.greatest("a", "b"))
        if tested is not None:
            pairs = pairs.withColumn("name", name).join(tested, "name", "left_anti").drop("name")
        pairs = pairs.checkpoint()
        if pairs.isEmpty():
            # The same hubs may have been drawn again; other members can still be linked.
            continue
        now = pairs.select(name.alias("name"))
        tested = now if tested is None else tested.union(now)
        labels = joined_labels(labels, confirmed_links(likely_pairs(pairs, classes), sets))

    placed, open_buckets = unjoined(members, labels, HUB_ROUNDS)
    left = placed.join(open_buckets.select("bucket"), "bucket").checkpoint()
    if left.isEmpty():
        return labels
    sizes = shared_sizes(sets.join(left.select("class_id").distinct(), "class_id"))
    return joined_labels(labels, tiled_links(left.join(sizes, "class_id").checkpoint(), classes, sets))


def unjoined(members: DataFrame, labels: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """All bucket members with their component, and the buckets that hold several components, with a hub (a, own) each."""
    placed = members.join(labels, "class_id")
    hub = F.min(F.struct(F.xxhash64("class_id", F.lit(turn)).alias("place"), F.col("class_id").alias("a"), F.col("component").alias("own")))
    buckets = placed.groupBy("bucket").agg(hub.alias("hub"), F.min("component").alias("low"), F.max("component").alias("high"))
    return placed, buckets.where("low != high").select("bucket", "hub.a", "hub.own")


def joined_labels(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (class_id, component) after ``links`` between classes have joined their components."""
    ends = [labels.select(F.col("class_id").alias(c), F.col("component").alias(to)) for c, to in (("a", "x"), ("b", "y"))]
    joined = links.join(ends[0], "a").join(ends[1], "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    merged = connected_components(joined).select(F.col("id").alias("component"), F.col("component").alias("merged"))
    return labels.join(merged, "component", "left").select("class_id", F.coalesce("merged", "component").alias("component")).checkpoint()


def near_copies(docs: DataFrame) -> DataFrame:
    """Group every row with its near copies.

    Two documents are linked when their sets of five-word shingles share at
    least 75% of their union. Returns doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (true for that document).
    A pair exactly at the limit is missed with a chance below 1 in 100,000;
    no pair below it is linked. Null and blank texts are linked with nothing.
    Rows that repeat a doc_id count as one document each. Further columns are
    ignored.
    """
    shared_dir(docs.sparkSession)
    with shuffles_removed(docs.sparkSession):
        rows = stored(described(docs), "near_signatures")
        full = rows.where("n_shingles > 0 and doc_id is not null")
        classes = full.groupBy("digest").agg(F.min(F.struct("doc_id", "signature")).alias("first"))
        classes = classes.select("digest", F.col("first.doc_id").alias("class_id"), "first.signature").checkpoint()
        labels = class_links(docs, classes)
    named = classes.select("digest", "class_id").join(labels, "class_id", "left")
    named = named.select("digest", F.coalesce("component", "class_id").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    out = rows.drop("signature").join(named, "digest", "left").withColumn("component_id", component)
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents of a folder."""
    return near_copies(read_documents(spark, data_dir))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, all columns as they are.

    Of rows that repeat both id and text, one is left.
    """
    ship_package(docs.sparkSession)
    return keep_rows(docs, near_copies(docs).where("kept").select("doc_id"))
