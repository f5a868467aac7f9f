"""Benchmark passages in a corpus, found through a positional inverted index.

The corpus is indexed in blocks of whole documents: for every term of a block
the places where it stands. To find a passage of a test item, the places of
its words are shifted back by their offsets in the passage and intersected,
starting from the rarest word. What is left are the places where the whole
phrase starts. With some slack in the shift, the same lists show passages in
which words were added or left out.

A block's lists never grow with the corpus. Only the lists of terms that test
items use leave the index, and an item is compared with a block only if the
block holds the rarest word of one of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import pieces, read_documents, stored

WINDOW_WORDS = 10
#: Places that a word may be off in a loose match.
SLACK = 2
#: Text that is indexed together; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
#: Words of test items that are compared with a block in one go.
BATCH_WORDS = 1 << 20
#: Unused places between documents, so that no match runs from one into the next.
APART = 64

#: A-Z become a-z; all other ASCII characters but digits and letters become spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
BETWEEN = b" . "

INDEX = "block long, term long, n long, places binary, doc_number long, doc_id long"


def term_ids(words: list[bytes]) -> np.ndarray:
    """64-bit hashes that stand for words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def index_rows(block: int, doc_ids: pa.Array, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The index of one block: a row for each term, for each document, and one for the documents' first places."""
    tokens = BETWEEN.join(t.translate(WORD_BYTES) for t in texts).split()
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_pylist()
    gap = codes == (words.index(b".") if b"." in words else -1)
    number = np.cumsum(gap)
    ends = np.append(np.flatnonzero(gap), len(codes))
    begins = np.append(0, ends[:-1] + 1)
    firsts = begins + APART * np.arange(len(texts))

    at = np.flatnonzero(~gap)
    order = np.sort(codes[at] << 32 | (at + APART * number[at]))
    codes, places = order >> 32, order & 0xFFFFFFFF
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    # Each list holds its first place and then the distances, which compress well.
    steps = np.diff(places, prepend=0)
    steps[starts] = places[starts]
    bounds = (4 * np.append(starts, len(codes))).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(steps.astype(np.uint32))])
    terms = term_ids(words)[codes[starts]]

    def rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
        kinds = {"block": pa.int64(), "term": pa.int64(), "n": pa.int64(), "places": pa.binary(), "doc_number": pa.int64(), "doc_id": pa.int64()}
        columns["block"] = pa.array(np.full(count, block))
        return pa.record_batch([columns.get(c, pa.nulls(count, kind)) for c, kind in kinds.items()], names=list(kinds))

    yield rows(len(starts), term=pa.array(terms), n=pa.array(np.diff(bounds) // 4, pa.int64()), places=lists)
    yield rows(len(texts), n=pa.array(ends - begins), doc_number=pa.array(np.arange(len(texts))), doc_id=doc_ids)
    steps = np.diff(firsts, prepend=0).astype(np.uint32)
    yield rows(1, places=pa.array([steps.tobytes()], pa.binary()))


def positional_index(docs: DataFrame) -> DataFrame:
    """Index all words of ``docs`` (doc_id, text) and store the index.

    Rows are of three kinds. With a ``term``: its ``places`` in the ``block``.
    With a ``doc_number``: a document and its number of words. With neither:
    the first places of the block's documents.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in pieces(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if texts and size + len(text) > BLOCK_BYTES:
                    yield from index_rows(block, pa.array(ids, pa.int64()), texts)
                    block, ids, texts, size = block + 1, [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield from index_rows(block, pa.array(ids, pa.int64()), texts)

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return stored(rows.mapInArrow(build, INDEX), "phrase_index")


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, words) of the distinct test items that have words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = [term_ids(t.translate(WORD_BYTES).split()).tolist() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(words, pa.list_(pa.int64()))], names=["item_id", "words"])

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), text.alias("text")).where("item_id is not null")
    return rows.distinct().mapInArrow(split, "item_id string, words array<long>").where("size(words) > 0")


def loose_starts(words: list[int], lists: dict[int, np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a phrase starts with no word more than ``slack`` places off, and whether it stands there exactly."""
    order = sorted(range(len(words)), key=lambda i: len(lists[words[i]]))
    starts = lists[words[order[0]]] - order[0]
    exact = np.ones(len(starts), bool)
    for i in order[1:]:
        if not len(starts):
            break
        places, wanted = lists[words[i]], starts + i
        after = np.searchsorted(places, wanted)
        off = np.minimum(
            np.abs(places[np.minimum(after, len(places) - 1)] - wanted), np.abs(places[np.maximum(after - 1, 0)] - wanted)
        )
        near = off <= slack
        starts, exact = starts[near], (exact & (off == 0))[near]
    return starts, exact


def passages_of(words: list[int], lists: dict[int, np.ndarray], window: int, slack: int) -> Iterator[tuple[int, int, int, bool]]:
    """(place, item_place, n_words, exact) of the passages that a block shares with one item.

    Windows that follow each other in both are one passage.
    """
    width = min(window, len(words))
    found = {True: [], False: []}
    missing = [i for i, w in enumerate(words) if w not in lists] + [len(words)]
    begin = 0
    for end in missing:
        for first in range(begin, end - width + 1):
            starts, exact = loose_starts(words[first : first + width], lists, slack)
            for kind in found:
                some = starts[exact == kind]
                found[kind].append(np.stack([some - first, np.full(len(some), first)]))
        begin = end + 1
    for kind, parts in found.items():
        if not parts:
            continue
        shift, first = np.concatenate(parts, axis=1)
        order = np.lexsort((first, shift))
        shift, first = shift[order], first[order]
        new = np.flatnonzero((np.diff(shift, prepend=-1 << 40) != 0) | (np.diff(first, prepend=-1) != 1))
        last = np.append(new[1:], len(first)) - 1 if len(new) else new
        for a, b in zip(new, last):
            yield int(shift[a] + first[a]), int(first[a]), int(first[b] - first[a]) + width, kind


def shared_passages(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """Passages of test items (item_id, text) in an indexed corpus.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window. Returns block, doc_number, item_id, place (the word
    of the document at which the passage starts, from 0), item_place, n_words
    and exact. Where exact is false, each word stands at most ``slack`` places
    from where the phrase would have it. Words are compared by 64-bit hashes.
    """
    if window + 2 * slack > APART:
        raise ValueError(f"window + 2 * slack must be at most {APART}")
    # An id may stand for several texts, so each text gets a number of its own.
    words = stored(item_words(items).withColumn("item", F.monotonically_increasing_id()), "item_words")
    total = words.agg(F.sum(F.size("words"))).first()[0] or 0
    batch = F.pmod(F.xxhash64("item"), F.lit(total // BATCH_WORDS + 1)).alias("batch")
    items = words.select(batch, "item", "item_id", "words")

    listed = index.where("term is not null").select("block", "term", "n", "places")
    terms = items.select("batch", F.explode("words").alias("term")).distinct()
    lists = stored(listed.join(terms, "term"), "term_places")

    # An item can only be in blocks that hold the rarest word of one of its windows.
    counts = lists.groupBy("batch", "term").agg(F.sum("n").alias("n"))
    placed = items.select("batch", "item", F.posexplode("words").alias("at", "term")).join(counts, ["batch", "term"], "left")
    ordered = F.array_sort(F.collect_list(F.struct("at", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term").alias("word"))))
    ranked = placed.groupBy("batch", "item").agg(F.transform(ordered, lambda x: x["word"]).alias("word"))
    last = F.greatest(F.size("word") - window + 1, F.lit(1))
    rarest = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice("word", i, window))["term"])
    anchors = ranked.select("batch", "item", F.explode(F.array_distinct(rarest)).alias("term"))
    visits = anchors.join(lists.select("batch", "block", "term"), ["batch", "term"]).select("batch", "block", "item").distinct()
    visits = visits.join(items, ["batch", "item"]).select("batch", "block", "item_id", "words")

    firsts = index.where("term is null and doc_number is null").select("block", "places")
    firsts = firsts.join(visits.select("batch", "block").distinct(), "block")
    lists = lists.select("batch", "block", "term", "places").unionByName(firsts.withColumn("term", F.lit(None).cast("long")))

    def meet(own: pa.Table, asked: pa.Table) -> pa.Table:
        rows, places, begins = [], {}, np.zeros(0, np.int64)
        if asked.num_rows:
            for term, steps in zip(own["term"].to_pylist(), own["places"].to_pylist()):
                at = np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.int64)
                if term is None:
                    begins = at
                else:
                    places[term] = at
        for item_id, words in zip(asked["item_id"].to_pylist(), asked["words"].to_pylist()):
            for place, item_place, n, exact in passages_of(words, places, window, slack):
                # A loose match may start a few places before its first word.
                doc = int(np.searchsorted(begins, place + slack, "right")) - 1
                rows.append((asked["block"][0].as_py(), doc, item_id, max(place - int(begins[doc]), 0), item_place, n, exact))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        names = ["block", "doc_number", "item_id", "place", "item_place", "n_words", "exact"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    groups = lists.groupBy("batch", "block").cogroup(visits.groupBy("batch", "block"))
    out = "block long, doc_number long, item_id string, place long, item_place long, n_words long, exact boolean"
    return groups.applyInArrow(meet, out)


def covered_words(passages: DataFrame) -> DataFrame:
    """(block, doc_number, n_hit): words of each document inside any of its passages, each counted once."""
    spans = passages.select("block", "doc_number", "place", (F.col("place") + F.col("n_words")).alias("end")).distinct()
    before = Window.partitionBy("block", "doc_number").orderBy("place", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("place", F.coalesce(F.max("end").over(before), F.lit(0)))
    added = spans.withColumn("fresh", F.greatest(fresh, F.lit(0)))
    return added.groupBy("block", "doc_number").agg(F.sum("fresh").alias("n_hit"))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, slack: int = SLACK) -> DataFrame:
    """How much of each document stands in test items.

    Returns one row for each row of ``docs``: doc_id, n_words, n_hit (words
    inside an exact passage), item_ids (the items that it holds passages of,
    sorted as text) and n_loose_items (items found exactly or loosely). Null
    and blank texts have no words. Rows that repeat a doc_id are judged one by
    one. Items with equal ids count once; those without an id are left out.
    Empty tables give no rows or no hits. Further columns are ignored.
    """
    index = positional_index(docs)
    passages = stored(shared_passages(index, items, window, slack), "shared_passages")
    exact = passages.where("exact")
    key = ["block", "doc_number"]
    named = passages.groupBy(*key).agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.count_distinct("item_id").alias("n_loose_items"),
    )
    rows = index.where("doc_number is not null").select(*key, "doc_id", F.col("n").alias("n_words"))
    joined = rows.join(named, key, "left").join(covered_words(exact), key, "left")
    return joined.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_loose_items", F.lit(0)).alias("n_loose_items"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the folder's ``benchmark`` items in all its documents."""
    found = contamination(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_loose_items",
    )
