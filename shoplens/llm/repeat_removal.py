"""Removing passages that already occur earlier in the corpus.

A passage is repeated when 100 bytes of it also start earlier: in a document
with a smaller id, or before it in its own. Suffix arrays find repeats, but
one array over a large corpus fits no machine, so equal strings must meet in
one shard first. Whole texts that equal an earlier one go without that:

1. Each 100-byte string is represented by an anchor, the 50-byte string in it
   with the lowest hash. Equal strings have equal anchors, and neighbouring
   strings mostly share theirs. Anchors that occur once cannot repeat.
2. The text around repeated anchors is sorted by anchor. Identical pieces
   collapse to their earliest place; the others form shards.
3. Each shard's suffix array is induced, and its common prefixes tell which
   100-byte strings are equal and which of them comes first.
4. An anchor with more text than a shard holds, such as a line that very many
   documents have in different surroundings, gets none. Its pieces are dealt
   by their own text, and the 100-byte strings of those that differ by digest.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from shoplens.llm.tables import pieces, read_documents, stored
from shoplens.session import shuffles_removed

LENGTH = 100
ANCHOR = 50
SHARD_BYTES = 2_000_000
CHUNK = 1 << 23
FACTOR = 0x9E3779B97F4A7C15


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes from each place on, joined from halves."""

    def joined(a: np.ndarray, b: np.ndarray, right: int) -> np.ndarray:
        return a * np.uint64(pow(FACTOR, right, 2**64)) + b

    one = np.random.default_rng(1).integers(0, 2**63, 256, dtype=np.uint64)[data]
    two = joined(one[:-1], one[1:], 1)
    four = joined(two[:-2], two[2:], 2)
    eight = joined(four[:-4], four[4:], 4)
    sixteen = joined(eight[:-8], eight[8:], 8)
    thirty_two = joined(sixteen[:-16], sixteen[16:], 16)
    n = len(data) - ANCHOR + 1
    out = joined(joined(thirty_two[:n], sixteen[32 : 32 + n], 16), two[48 : 48 + n], 2)
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchored_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first start, last start) of neighbouring 100-byte strings with one anchor."""
    parts = []
    for begin in range(0, len(data) - LENGTH + 1, CHUNK):
        hashes = anchor_hashes(data[begin : begin + CHUNK + LENGTH - 1])
        low = (hashes & np.uint64(2**64 - 2**24)) | np.arange(len(hashes), dtype=np.uint64)
        for width in (1, 2, 4, 8, 16):
            low = np.minimum(low[:-width], low[width:])
        span = LENGTH - ANCHOR + 1 - 32
        low = np.minimum(low[:-span], low[span:])
        change = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        last = np.append(change[1:], len(low)) - 1
        parts.append((hashes[(low[change] & np.uint64(2**24 - 1)).astype(np.int64)].view(np.int64), change + begin, last + begin))
    if not parts:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*parts))


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors_of(rows: DataFrame) -> DataFrame:
    """(anchor, place, run) for all 100-byte strings; run holds the first start and how many follow.

    An anchor that recurs in a document gives one row, with minus its number
    of runs as run, so a text of one repeated word does not flood the anchor's
    task.
    """

    def runs_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        anchor, first, last = anchored_runs(np.frombuffer(text_bytes(text), np.uint8))
        own, at, times = np.unique(anchor, return_index=True, return_counts=True)
        return own, np.where(times > 1, -times, (first[at] << 8) | (last[at] - first[at]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 256):
            found = [runs_of(x.as_py()) for x in batch.column(1)]
            places = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            anchor, run = (np.concatenate([f[i] for f in found]) for i in range(2))
            yield pa.record_batch([pa.array(anchor), pa.array(places), pa.array(run)], names=["anchor", "place", "run"])

    return rows.mapInArrow(find, "anchor long, place long, run long")


def repeated_only(anchors: DataFrame) -> DataFrame:
    """The rows whose anchor occurs more than once, in one document or several.

    Adds ``common``: whether the text around the anchor may exceed a shard.
    One pass over sorted rows finds out; a task holds one batch and the rows
    of one anchor that is not known to be common.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def judged(rows: pa.RecordBatch, ended: bool) -> tuple[pa.RecordBatch, pa.RecordBatch, list[int]]:
            """Repeated rows of the settled anchors, the rows still open, and the last anchor if it is common."""
            anchor = rows.column(0).to_numpy()
            starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
            times = np.add.reduceat(np.maximum(1, -rows.column(2).to_numpy()), starts)
            common = (times * LENGTH > SHARD_BYTES) | np.isin(anchor[starts], known)
            settled = len(anchor) if ended or common[-1] else int(starts[-1])
            sizes = np.diff(np.append(starts, len(anchor)))
            columns = [*rows.columns, pa.array(np.repeat(common, sizes))]
            marked = pa.record_batch(columns, names=["anchor", "place", "run", "common"])
            repeated = pa.array(np.repeat((times > 1) | common, sizes)[:settled])
            return marked.slice(0, settled).filter(repeated), rows.slice(settled), [int(anchor[-1])] if common[-1] else []

        held, known = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if held else batch
            found, held, known = judged(rows, False)
            yield found
        if held:
            yield judged(held, True)[0]

    ordered = anchors.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(keep, "anchor long, place long, run long, common boolean")


def packed_texts(rows: DataFrame) -> DataFrame:
    """(place, packed): compressed texts, which are cheaper to shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in pieces(batches):
            packed = [squeeze(text_bytes(x.as_py())) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(packed, pa.binary())], names=["place", "packed"])

    return rows.mapInArrow(pack, "place long, packed binary")


def later_copies(rows: DataFrame) -> DataFrame:
    """(place) of the texts that equal the text of an earlier document."""
    digests = rows.select("place", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("place > first").select("place").distinct()


def runs_in(text: bytes, runs: list[dict]) -> Iterator[tuple[int, int, int]]:
    """(anchor, first start, last start) of the runs of one document, recurring anchors in full."""
    several = [r["anchor"] for r in runs if r["run"] < 0]
    if several:
        anchor, first, last = anchored_runs(np.frombuffer(text, np.uint8))
        own = np.isin(anchor, several)
        yield from zip(anchor[own].tolist(), first[own].tolist(), last[own].tolist())
    for r in runs:
        if r["run"] >= 0:
            first = r["run"] >> 8
            yield r["anchor"], first, first + (r["run"] & 255)


def anchored_pieces(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """(deal, place, first, length, common, piece): the text of all runs in ``repeated``.

    Pieces that must meet have the same ``deal``: those around one anchor, or
    only identical ones if the anchor is common. A piece that its own document
    has before is null, and its row is dealt by a number of its own, for there
    is nothing left to find out about it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in pieces(batches, 32):
            out = []
            for place, packed, runs in zip(*(c.to_pylist() for c in batch.columns)):
                text, seen = unpack(packed), set()
                common = {r["anchor"] for r in runs if r["common"]}
                for anchor, first, last in sorted(runs_in(text, runs), key=lambda r: r[1]):
                    piece = text[first : last + LENGTH]
                    if (anchor, piece) in seen:
                        out.append((place * 31 + first & 0xFFFFFFFF, place, first, len(piece), False, None))
                        continue
                    seen.add((anchor, piece))
                    deal = anchor ^ zlib.crc32(piece) if anchor in common else anchor
                    out.append((deal, place, first, len(piece), anchor in common, piece))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            columns = zip(*out) if out else [()] * 6
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["deal", "place", "first", "length", "common", "piece"])

    runs = repeated.groupBy("place").agg(F.collect_list(F.struct("anchor", "run", "common")).alias("runs"))
    joined = packed_texts(rows).join(runs, "place").select("place", "packed", "runs")
    return joined.mapInArrow(cut, "deal long, place long, first long, length long, common boolean, piece binary")


def later_strings(texts: list[bytes], places: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, from, to) of the bytes in a shard that an earlier equal 100-byte string covers."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts])
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(data)) - begins[owner]
    fits = inside + LENGTH <= lengths[owner]
    whole = np.flatnonzero(fits)
    # Most suffixes start too near the end of their text to count; only the others are compared.
    suffixes = suffix_array(data, LENGTH)
    suffixes = suffixes[fits[suffixes]]
    group = np.zeros(len(data), np.int64)
    group[suffixes] = np.cumsum(permuted_common_prefixes(data, suffixes, LENGTH)[suffixes] < LENGTH)

    owner, start, group = owner[whole], firsts[owner[whole]] + inside[whole], group[whole]
    order = np.lexsort((start, places[owner], group))
    same = group[order[1:]] == group[order[:-1]]
    moved = (places[owner[order[1:]]] != places[owner[order[:-1]]]) | (start[order[1:]] != start[order[:-1]])
    # A string is later if anything in its group before it stands elsewhere.
    opens = np.append(True, ~same)
    elsewhere = np.cumsum(np.append(0, same & moved))
    later = np.zeros(len(order), bool)
    later[order] = elsewhere > np.maximum.accumulate(np.where(opens, elsewhere, 0))

    hit = np.flatnonzero(later)
    if not len(hit):
        return (np.zeros(0, np.int64),) * 3
    breaks = np.flatnonzero((np.diff(hit) != 1) | (np.diff(owner[hit]) != 0))
    head, tail = hit[np.append(0, breaks + 1)], hit[np.append(breaks, len(hit) - 1)]
    return places[owner[head]], start[head], start[tail] + LENGTH


def repeated_ranges(cut: DataFrame) -> DataFrame:
    """(place, from, to, digest): byte ranges covered by 100-byte strings that also start earlier.

    Rows with a digest are single strings around common anchors, for which
    that is still open.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranges(place, begin, end, digest=None) -> pa.RecordBatch:
            digest = pa.nulls(len(place), pa.binary()) if digest is None else pa.array(digest, pa.binary())
            return pa.record_batch([*(pa.array(x, pa.int64()) for x in (place, begin, end)), digest], names=["place", "from", "to", "digest"])

        texts, places, firsts, size = [], [], [], 0
        last = origin = None
        for batch in pieces(batches, 2048):
            found = ([], [], [], [])
            for deal, place, first, length, common, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if piece is None or last == (deal, piece):
                    if piece is None or origin != (place, first):
                        for out, value in zip(found, (place, first, first + length, None)):
                            out.append(value)
                    continue
                if size >= SHARD_BYTES and last[0] != deal:
                    yield ranges(*later_strings(texts, np.array(places), np.array(firsts)))
                    texts, places, firsts, size = [], [], [], 0
                last, origin = (deal, piece), (place, first)
                if common:
                    for k in range(length - LENGTH + 1):
                        digest = hashlib.blake2b(piece[k : k + LENGTH], digest_size=16).digest()
                        for out, value in zip(found, (place, first + k, first + k + LENGTH, digest)):
                            out.append(value)
                    continue
                texts.append(piece)
                places.append(place)
                firsts.append(first)
                size += length
            yield ranges(*found)
        if texts:
            yield ranges(*later_strings(texts, np.array(places), np.array(firsts)))

    ordered = cut.repartition("deal").sortWithinPartitions("deal", "piece", "place", "first")
    return ordered.mapInArrow(scan, "place long, from long, to long, digest binary")


def settled_ranges(ranges: DataFrame) -> DataFrame:
    """(place, from, to) of ``ranges``, with those strings around common anchors that also start earlier."""
    strings = ranges.where("digest is not null").withColumn("start", F.struct("place", "from"))
    first = strings.groupBy("digest").agg(F.min("start").alias("first"), F.count("*").alias("n")).where("n > 1")
    later = strings.join(first, "digest").where("start > first")
    return ranges.where("digest is null").union(later.select(ranges.columns)).drop("digest")


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` without the bytes that repeat earlier text.

    Returns doc_id, n_bytes (of the UTF-8 text), n_removed, n_spans (removed
    ranges), kept_sha256 and kept, the remaining bytes joined. Null counts as
    an empty text; a null doc_id comes before all others. Rows that repeat a
    doc_id and its text are one document and get equal results.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select(place.alias("place"), F.col("text").alias("text"))
    with shuffles_removed(docs.sparkSession):
        copies = stored(later_copies(rows), "later_copies")
        cut = anchored_pieces(rows, repeated_only(anchors_of(rows)).join(copies, "place", "left_anti"))
        found = stored(repeated_ranges(cut), "repeated_ranges")
    ranges = settled_ranges(found)
    whole = copies.select("place", F.lit(0).cast("long").alias("from"), F.lit(None).cast("long").alias("to"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in pieces(batches, 128):
            out = []
            for place, packed, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                text = unpack(packed)
                kept, end, removed, spans = [], 0, 0, 0
                found = [(r["from"], r["to"]) for r in ranges or ()]
                if any(stop is None for _, stop in found):
                    found = [(0, len(text))] if len(text) >= LENGTH else []
                for begin, stop in sorted(found):
                    if begin > end or not spans:
                        kept.append(text[end:begin])
                        spans += 1
                        end = begin
                    removed += max(0, stop - end)
                    end = max(end, stop)
                kept.append(text[end:])
                left = b"".join(kept)
                out.append((None if place == -(2**63) else place, len(text), removed, spans, hashlib.sha256(left).hexdigest(), left))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=[c.split()[0] for c in KEPT.split(", ")])

    by_place = ranges.union(whole).groupBy("place").agg(F.collect_set(F.struct("from", "to")).alias("ranges"))
    joined = packed_texts(rows).join(by_place, "place", "left").select("place", "packed", "ranges")
    return joined.mapInArrow(remove, KEPT)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeat removal leaves of all documents of a folder."""
    return remove_repeats(read_documents(spark, data_dir)).drop("kept")
