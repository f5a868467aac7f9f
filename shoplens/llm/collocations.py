"""Collocations: phrases whose words come together more often than apart.

Phrases are counted inside each task by a shallow trie over word ids with hash
containers below it. A container that grows large bursts into one for each
next word. When a task holds too many phrases, its largest subtrees leave as
sorted runs, and Spark adds up the runs of one prefix in one partition.

Words and pairs are counted first. A longer phrase can only be frequent if all
its pairs are, so the second pass keeps the others out by means of a bitmap of
the frequent pairs. The bitmap has a largest size. Beyond it, more phrases
pass and are counted in vain, but no count changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import pieces, read_documents, stored

LONGEST = 4
LEAST_COUNT = 30
COVERED_PERCENT = 80
SCALE = 2_000_000
TOP = 2000

ID_BITS = 21
#: Words that are counted in one go.
SLICE_WORDS = 1 << 20
TEXT_BYTES = 8 << 20
#: Phrases that a container holds before it bursts, and that a task holds before it spills.
BURST = 4096
HELD = 1 << 20
#: The bitmap of frequent pairs: bits for each pair, most bits, bits built in one task.
PAIR_BITS = 16
MOST_BITS = 28
SEGMENT_BITS = 16

#: Ends of pieces become full stops, A-Z become a-z.
PIECE_BYTES = bytes(46 if c in b".,;:!?\n\v\f\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))


class PhraseTrie:
    """Phrase counts of one task, by language and first word, then in hash containers.

    A phrase's further words are packed into one integer, ID_BITS for each.
    """

    def __init__(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.containers: dict[tuple, dict[int, int]] = {}
        self.split: set[tuple] = set()
        self.held = 0

    def add(self, lang: str, first: np.ndarray, rest: np.ndarray) -> None:
        """Count phrases, given as first words and packed further words."""
        order = np.lexsort((rest, first))
        first, rest = first[order], rest[order]
        new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(rest, prepend=-1) != 0))
        counts = np.diff(np.append(new, len(first))).tolist()
        for word, rows in groupby(zip(first[new].tolist(), rest[new].tolist(), counts), key=lambda row: row[0]):
            if (lang, word) in self.split:
                for second, below in groupby(rows, key=lambda row: row[1] >> 2 * ID_BITS):
                    self.fill((lang, word, second), below)
            else:
                self.fill((lang, word), rows)

    def fill(self, prefix: tuple, rows: Iterator[tuple[int, int, int]]) -> None:
        container = self.containers.setdefault(prefix, {})
        before = len(container)
        for _, rest, count in rows:
            container[rest] = container.get(rest, 0) + count
        self.held += len(container) - before
        # Below one word only, there is nothing left to burst into.
        if len(container) > BURST and len(prefix) == 2 and max(container) & ((1 << 2 * ID_BITS) - 1):
            self.burst(prefix)

    def burst(self, prefix: tuple) -> None:
        self.split.add(prefix)
        for rest, count in self.containers.pop(prefix).items():
            self.containers.setdefault((*prefix, rest >> 2 * ID_BITS), {})[rest] = count

    def spill(self, most: int) -> Iterator[tuple[str, list[bytes], list[int]]]:
        """Let whole subtrees go, the largest first, until at most ``most`` phrases are held."""
        words = [b"", *self.ids]
        low = (1 << ID_BITS) - 1
        for prefix in sorted(self.containers, key=lambda p: len(self.containers[p]), reverse=True):
            if self.held <= most:
                break
            container = self.containers.pop(prefix)
            self.held -= len(container)
            head = words[prefix[1]]
            run = sorted(
                (b" ".join([head, *[words[i] for i in (rest >> 2 * ID_BITS, rest >> ID_BITS & low, rest & low) if i]]), count)
                for rest, count in container.items()
            )
            yield prefix[0], [phrase for phrase, _ in run], [count for _, count in run]


def pair_keys(lang: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit keys of word pairs, from the hashes of their words."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) ^ right) + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def pair_bitmap(pairs: DataFrame) -> bytes:
    """A bitmap that holds all of ``pairs`` (lang, phrase), at most 2^MOST_BITS bits long."""
    bits = min(max((PAIR_BITS * pairs.count()).bit_length(), SEGMENT_BITS), MOST_BITS)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 8192):
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            keys = [pair_keys(lang, *word_hashes(phrase.encode().split(b" "))[:, None])[0] for lang, phrase in rows]
            at = (np.array(keys, np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
            yield pa.record_batch([pa.array(at >> SEGMENT_BITS), pa.array(at & ((1 << SEGMENT_BITS) - 1))], names=["segment", "bit"])

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        segment = np.zeros(1 << SEGMENT_BITS, bool)
        segment[rows["bit"]] = True
        return pd.DataFrame({"segment": rows["segment"][:1], "bits": [np.packbits(segment).tobytes()]})

    placed = pairs.select("lang", "phrase").mapInArrow(place, "segment long, bit long").distinct()
    whole = bytearray(1 << bits - 3)
    size = 1 << SEGMENT_BITS - 3
    for row in placed.groupBy("segment").applyInPandas(fill, "segment long, bits binary").toLocalIterator():
        whole[row.segment * size : (row.segment + 1) * size] = row.bits
    return bytes(whole)


def phrase_counts(docs: DataFrame, shortest: int, longest: int, pairs: Broadcast | None = None) -> DataFrame:
    """(lang, phrase, n): occurrences of all phrases of ``shortest`` to ``longest`` words.

    With ``pairs``, a bitmap, only phrases all of whose pairs may be in it. The
    empty phrase counts the words of its language.
    """

    def starts(lang: str, ids: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, further words packed) of the phrases of each length."""
        good = ids[:-1].astype(bool) & ids[1:].astype(bool)
        if pairs is not None:
            bitmap = np.frombuffer(pairs.value, np.uint8)
            at = np.flatnonzero(good)
            bit = pair_keys(lang, hashes[at], hashes[at + 1]) >> np.uint64(64 - (8 * len(bitmap)).bit_length() + 1)
            good[at] = bitmap[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1
        at = np.flatnonzero(ids)
        rest = np.zeros(len(at), np.int64)
        for length in range(1, longest + 1):
            if length > 1:
                inside = at + length - 2 < len(good)
                at, rest = at[inside], rest[inside]
                on = good[at + length - 2]
                at, rest = at[on], rest[on]
                rest = rest | ids[at + length - 1] << (LONGEST - length) * ID_BITS
            if length >= shortest:
                yield at, rest

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, total = PhraseTrie(), {}

        def runs(most: int) -> Iterator[pa.RecordBatch]:
            waiting = ([], [], [])
            for lang, phrases, counts in trie.spill(most):
                for column, values in zip(waiting, ([lang] * len(phrases), phrases, counts)):
                    column.extend(values)
                if len(waiting[0]) > 1 << 15:
                    yield batch_of(*waiting)
                    waiting = ([], [], [])
            yield batch_of(*waiting)

        for lang, texts in texts_by_language(batches):
            tokens = b" . ".join(t.translate(PIECE_BYTES).replace(b".", b" . ") for t in texts).split()
            for a in range(0, len(tokens), SLICE_WORDS):
                part = tokens[a : a + SLICE_WORDS + longest - 1]
                if len(trie.ids) + len(part) >= 1 << ID_BITS:
                    yield from runs(0)
                    trie = PhraseTrie()
                coded = pa.array(part, pa.binary()).dictionary_encode()
                words = coded.dictionary.to_pylist()
                own = np.array([0 if w == b"." else trie.ids.setdefault(w, len(trie.ids) + 1) for w in words], np.int64)
                codes = coded.indices.to_numpy()
                ids = own[codes]
                total[lang] = total.get(lang, 0) + np.count_nonzero(ids[:SLICE_WORDS])
                found = list(starts(lang, ids, word_hashes(words)[codes] if pairs is not None else ids))
                at, rest = (np.concatenate(x) for x in zip(*found))
                counted = at < SLICE_WORDS
                trie.add(lang, ids[at[counted]], rest[counted])
                if trie.held > HELD:
                    yield from runs(HELD // 2)
        yield from runs(0)
        if shortest == 1:
            yield batch_of(list(total), [b""] * len(total), list(total.values()))

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce("text", F.lit("")).cast("binary"))
    runs = rows.mapInArrow(count, "lang string, phrase string, n long")
    # The first two words settle the partition, so a very common first word is spread.
    prefix = F.hash("lang", F.substring_index("phrase", " ", 2)).alias("prefix")
    return runs.select(prefix, "*").repartition("prefix").groupBy("prefix", "lang", "phrase").agg(F.sum("n").alias("n")).drop("prefix")


def batch_of(langs: list[str], phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
    text = pa.array(phrases, pa.binary()).view(pa.string())
    return pa.record_batch([pa.array(langs, pa.string()), text, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])


def texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, about TEXT_BYTES of all languages together."""
    waiting, size = {}, 0
    for batch in pieces(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            waiting.setdefault(lang, []).append(text)
            size += len(text)
            if size > TEXT_BYTES:
                yield from waiting.items()
                waiting, size = {}, 0
    yield from waiting.items()


def joined(words: str, first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, covered: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The best phrases of two to four words in each language of ``docs`` (lang, text).

    A phrase that occurs a times is cut where its parts, l and r times, go
    together worst: score = floor(2000000 * a / (l + r)), ties to the first
    cut. Phrases seen fewer than ``least`` times are left out, and so are those
    inside a longer one that occurs at least ``covered`` percent as often.

    Returns lang, rank (from 1 to ``top``; by score, a, phrase), phrase, a, l,
    r, n (words of the language) and score. A null language is ``und``, a null
    text has no words. Every row counts, repeated ones too. Languages without
    such phrases, and an empty table, give no rows. Further columns are ignored.
    """
    frequent = (F.col("n") >= least) | (F.col("phrase") == "")
    short = stored(phrase_counts(docs, 1, 2).where(frequent), "short_phrases")
    pairs = docs.sparkSession.sparkContext.broadcast(pair_bitmap(short.where("phrase like '% %'")))
    long = phrase_counts(docs, 3, LONGEST, pairs).where(frequent)
    counts = stored(short.union(long), "frequent_phrases")

    words = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cut = words.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    sides = cut.select("lang", "phrase", "a", "k", joined("words", 1, F.col("k")).alias("left"), joined("words", F.col("k") + 1, F.size("words")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        sides = sides.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"cast(cast({SCALE} as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r) as bigint)")
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("worst")
    scored = sides.groupBy("lang", "phrase", "a").agg(worst)

    # Every shorter phrase inside a longer one, with the longer one's count.
    inner = words.where("size(words) > 2").select("lang", "a", "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("m"))
    inner = inner.select("lang", "a", "words", "m", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("m") + 1)).alias("at"))
    inner = inner.groupBy("lang", joined("words", F.col("at"), F.col("m")).alias("phrase")).agg(F.max("a").alias("outer"))
    enough = F.col("outer").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered
    free = scored.join(inner, ["lang", "phrase"], "left").where(F.col("outer").isNull() | ~enough)

    total = counts.where("phrase = ''").select("lang", "n")
    best = [F.col("worst.score").desc(), F.col("a").desc(), F.col("phrase")]
    # Ranked in shares first, so that no task sorts all phrases of a language.
    shares = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*best)
    leading = free.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(total, "lang").select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of each language over all documents of a folder."""
    return collocations(read_documents(spark, data_dir))
