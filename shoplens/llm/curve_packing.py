"""Packing documents into training sequences along a space-filling curve.

Each document gets a hashed vector of its tokens, projected to a few
dimensions. The cell of that point on a Hilbert curve is one number, and
documents with near numbers have similar tokens. Spark sorts documents into
ranges of that number; each range is cut into full sequences, so a sequence
holds neighbours along the curve.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import pieces, read_documents, stored
from shoplens.llm.word_tokens import ids_crc32, text_encoder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE = 2048
BUCKETS = 1024
DIMENSIONS = 4
BITS = 12


def projection(seed: int = 7) -> np.ndarray:
    """Random directions that take a hashed vector to few dimensions."""
    return np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS))


def document_point(ids: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Cell of a document in a grid of 2^BITS steps a side.

    Token ids are hashed to buckets, damped counts give a vector of length
    one, and its projection, normal by nature, is spread evenly over the grid.
    """
    hashed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)
    counts = np.sqrt(np.bincount(hashed.astype(np.int64), minlength=BUCKETS))
    point = counts @ directions / max(np.linalg.norm(counts), 1e-12)
    share = 1 / (1 + np.exp(-1.702 * point))
    return np.minimum((share * 2**BITS).astype(np.int64), 2**BITS - 1)


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid cells.

    Skilling's transform: undo the excess rotations from the highest bit
    down, Gray-encode, then interleave the bits of all dimensions.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    bit = 1 << (bits - 1)
    while bit > 1:
        low = bit - 1
        for i in range(dims):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (bits - 1)
    while bit > 1:
        turn ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def tokens_on_curve(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER, end_id: int = END_ID) -> DataFrame:
    """(doc_id, curve, n_tokens, ids): token ids of each row and its place on the curve.

    Ids are kept as 16-bit integers, so the vocabulary must be below 65,536.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, tokenizer_dir)
        directions = projection()
        end = np.array([end_id], "<u4").tobytes()
        for batch in pieces(batches, 1024):
            ids = [x + end for x in encoder.encode(batch.column(1))]
            cells = np.array([document_point(np.frombuffer(x, "<u4"), directions) for x in ids])
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(hilbert_keys(cells)),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([np.frombuffer(x, "<u4").astype("<u2").tobytes() for x in ids], pa.binary()),
                ],
                names=["doc_id", "curve", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, curve long, n_tokens long, ids binary")


def cut_pieces(doc_ids: list, ids: list[np.ndarray], position: int, length: int = SEQUENCE) -> list[tuple]:
    """Cut documents laid end to end from ``position`` at every ``length`` tokens.

    Gives (doc_id, start, length, ids_crc32, doc_tokens, sequence, offset).
    """
    out = []
    for doc_id, own in zip(doc_ids, ids):
        start = 0
        while start < len(own):
            offset = position % length
            n = min(length - offset, len(own) - start)
            crc = ids_crc32(own[start : start + n].astype("<u4").tobytes())
            out.append((doc_id, start, n, crc, len(own), position // length, offset))
            start += n
            position += n
    return out


PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_along_curve(docs: DataFrame, tokenizer_dir: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Pack every row of ``docs`` into sequences of ``length`` tokens.

    Returns one row per piece: the tokens of a document that lie in one
    sequence. Every sequence is full, but for the last one of each range of
    the curve. Documents on one point of the curve are spread over ranges by
    a hash, so a large group of copies fills many sequences in many tasks.

    A null or empty text is the end id alone. Repeated rows are packed as
    often as they occur. Further columns are ignored. An empty table gives
    no pieces.
    """
    tokens = stored(tokens_on_curve(docs, tokenizer_dir), "curve_tokens")
    tie = F.xxhash64("doc_id")
    ordered = tokens.repartitionByRange("curve", tie).sortWithinPartitions("curve", tie)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        position = 0
        for batch in pieces(batches):
            ids = [np.frombuffer(x.as_buffer(), "<u2") for x in batch.column(3)]
            rows = cut_pieces(batch.column(0).to_pylist(), ids, position, length)
            position += sum(map(len, ids))
            columns = list(zip(*rows))
            columns[5] = [first + x for x in columns[5]]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])

    return ordered.mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents of a folder into sequences of 2,048 tokens."""
    return pack_along_curve(read_documents(spark, data_dir))
