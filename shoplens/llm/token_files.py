"""Token ids in compact files, coded by a range asymmetric numeral system.

A file holds independent blocks of whole documents, in ascending order of
doc_id. One frequency table, counted over the whole corpus, serves all
blocks. Inside a block, token i goes to lane i mod LANES; the lanes are coded
side by side and share one stream of 32-bit words. Checkpoints keep the lanes'
states and the place in the stream every few steps, so a reader can start in
the middle of a block, and every block carries a checksum of its ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import pieces, read_documents, running_start, stored
from shoplens.llm.word_tokens import ids_crc32, text_encoder
from shoplens.session import run_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PRECISION = 20
LANES = 1024
CHECKPOINT_STEPS = 128
BLOCK_IDS = 1 << 19
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


@dataclass
class FrequencyTable:
    """Token frequencies scaled to a sum of 2^PRECISION; every counted token keeps at least 1."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def scaled(cls, frequency: np.ndarray) -> FrequencyTable:
        start = np.cumsum(frequency) - frequency
        symbol = np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency.astype(np.int64))
        return cls(frequency.astype(np.uint64), start.astype(np.uint64), symbol)

    @classmethod
    def counted(cls, counts: np.ndarray) -> FrequencyTable:
        total = 1 << PRECISION
        seen = counts > 0
        if not seen.any():
            return cls.scaled(np.array([total]))
        if seen.sum() > total:
            raise ValueError(f"more than {total} distinct token ids")
        spare = total - int(seen.sum())
        scaled = np.where(seen, 1 + np.floor(counts / counts.sum() * spare), 0).astype(np.int64)
        scaled[np.argmax(scaled)] += total - scaled.sum()
        return cls.scaled(scaled)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """Code ids into (checkpoints, words), both little-endian.

    A checkpoint is one place in the word stream and LANES states.
    """
    steps = -(-len(ids) // LANES)
    state = np.full(LANES, LOW, np.uint64)
    frequency, start = table.frequency[ids], table.start[ids]
    words: list[np.ndarray] = []
    saved: list[tuple[int, np.ndarray]] = []
    written = 0
    shift = np.uint64(63 - PRECISION)
    for step in range(steps - 1, -1, -1):
        f, s = frequency[step * LANES : (step + 1) * LANES], start[step * LANES : (step + 1) * LANES]
        x = state[: len(f)]
        full = x >= (f << shift)
        out = x[full].astype(np.uint32)
        x = np.where(full, x >> WORD_BITS, x)
        high, rest = np.divmod(x, f)
        state[: len(f)] = (high << np.uint64(PRECISION)) + rest + s
        words.append(out)
        written += len(out)
        if step % CHECKPOINT_STEPS == 0:
            saved.append((written, state.copy()))
    checkpoints = b"".join(np.uint64(written - at).tobytes() + x.tobytes() for at, x in reversed(saved))
    return checkpoints, b"".join(w.astype("<u4").tobytes() for w in reversed(words))


def decode_block(checkpoints: bytes, words: bytes, n_ids: int, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids at positions ``first`` to ``last`` of a block, read from the nearest checkpoint on."""
    last = n_ids if last is None else min(last, n_ids)
    if first >= last:
        return np.zeros(0, np.uint32)
    size = LANES + 1
    saved = np.frombuffer(checkpoints, "<u8").reshape(-1, size)
    stream = np.frombuffer(words, "<u4").astype(np.uint64)
    mark = first // (LANES * CHECKPOINT_STEPS)
    at, state = int(saved[mark, 0]), saved[mark, 1:].copy()
    out = []
    begin = mark * CHECKPOINT_STEPS
    mask = np.uint64((1 << PRECISION) - 1)
    for step in range(begin, -(-last // LANES)):
        x = state[: min(LANES, n_ids - step * LANES)]
        slot = x & mask
        symbol = table.symbol[slot]
        x = table.frequency[symbol] * (x >> np.uint64(PRECISION)) + slot - table.start[symbol]
        need = np.flatnonzero(x < LOW)
        x[need] = (x[need] << WORD_BITS) | stream[at : at + len(need)]
        at += len(need)
        state[: len(x)] = x
        out.append(symbol)
    return np.concatenate(out)[first - begin * LANES : last - begin * LANES]


def token_table(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER, end_id: int = END_ID) -> DataFrame:
    """(part, doc_id, n_tokens, ids): the ids of every document, in ranges of ascending doc_id.

    Ids are kept as 16-bit integers, so the vocabulary must be below 65,536.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, tokenizer_dir)
        part = TaskContext.get().partitionId()
        end = np.array([end_id], "<u2").tobytes()
        for batch in pieces(batches, 1024):
            ids = [np.frombuffer(x, "<u4").astype("<u2").tobytes() + end for x in encoder.encode(batch.column(1))]
            yield pa.record_batch(
                [pa.array([part] * len(ids), pa.int64()), batch.column(0), pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["part", "doc_id", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode, "part long, doc_id long, n_tokens long, ids binary")


def count_ids(tokens: DataFrame) -> DataFrame:
    """(id, n): how often each token id occurs in the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in pieces(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


BLOCKS = "part long, first_doc long, doc_ids array<long>, doc_tokens array<long>, checksum long, checkpoints binary, words binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None, tokenizer: str = TOKENIZER, end_id: int = END_ID) -> None:
    """Write the ids of all documents to ``path``/blocks and the shared table to ``path``/frequencies.

    The frequency table has one row for each token id of the vocabulary, so
    it is small at any size of the corpus and goes to every task.
    """
    spark = docs.sparkSession
    tokens = stored(token_table(docs, tokenizer_dir, tokenizer, end_id), "token_table")
    counts = np.zeros(1 << 16, np.int64)
    for row in count_ids(tokens).collect():
        counts[row.id] = row.n
    table = FrequencyTable.counted(counts)
    scaled = [(int(i), int(f)) for i, f in enumerate(table.frequency) if f]
    spark.createDataFrame(scaled, "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(table.frequency.astype(np.int64))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.scaled(shared.value)

        def block(part: int, docs: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
            joined = np.concatenate(ids)
            checkpoints, words = encode_block(joined, table)
            row = [part, docs[0], docs, [len(x) for x in ids], ids_crc32(joined.astype("<u4").tobytes()), checkpoints, words]
            types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names=[c.split()[0] for c in BLOCKS.split(", ")])

        own_part, own_docs, own_ids, size = -1, [], [], 0
        for batch in pieces(batches, 64):
            for part, doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if own_ids and (part != own_part or size >= BLOCK_IDS):
                    yield block(own_part, own_docs, own_ids)
                    own_docs, own_ids, size = [], [], 0
                own_part = part
                own_docs.append(doc_id)
                own_ids.append(np.frombuffer(ids.as_py(), "<u2"))
                size += len(own_ids[-1])
        if own_ids:
            yield block(own_part, own_docs, own_ids)

    blocks = tokens.select("part", "doc_id", "ids").mapInArrow(encode, BLOCKS)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(part, doc_id, n_tokens, ids) of every document in the files.

    ``ids`` holds little-endian unsigned 32-bit integers. A block whose ids
    do not match its checksum is an error.
    """
    frequency = np.zeros(1 << 16, np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():
        frequency[row.id] = row.frequency
    shared = spark.sparkContext.broadcast(frequency)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.scaled(shared.value)
        for batch in pieces(batches, 1):
            row = batch.to_pylist()[0]
            lengths = row["doc_tokens"]
            ids = decode_block(row["checkpoints"], row["words"], sum(lengths), table).astype("<u4")
            if zlib.crc32(ids.tobytes()) != row["checksum"]:
                raise ValueError(f"damaged block of document {row['first_doc']}")
            own = [x.tobytes() for x in np.split(ids, np.cumsum(lengths)[:-1])]
            yield pa.record_batch(
                [pa.array([row["part"]] * len(own), pa.int64()), pa.array(row["doc_ids"], pa.int64()), pa.array(lengths, pa.int64()), pa.array(own, pa.binary())],
                names=["part", "doc_id", "n_tokens", "ids"],
            )

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    return blocks.mapInArrow(decode, "part long, doc_id long, n_tokens long, ids binary")


def file_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the files.

    ``start`` counts the ids of all documents before it. Rows that repeat a
    doc_id follow each other in any order.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = [ids_crc32(x.as_py()) for x in batch.column(3)]
            yield pa.record_batch([*batch.columns[:3], pa.array(crc, pa.int64())], names=["part", "doc_id", "n_tokens", "ids_crc32"])

    read = read_token_files(spark, path).mapInArrow(sums, "part long, doc_id long, n_tokens long, ids_crc32 long")
    placed = running_start(stored(read, "token_index"), "part", ["doc_id", "ids_crc32"], "n_tokens", "start")
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents of a folder as token files and index what the files hold.

    A null or empty text is the end id alone. An empty table gives empty files.
    """
    path = run_dir(spark, "token_files")
    write_token_files(read_documents(spark, data_dir), path)
    return file_index(spark, path)
