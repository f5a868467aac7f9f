"""Document fingerprints from word chains behind common words.

Common words (articles, prepositions, ...) are spread over all natural text.
The content words that follow one of them make a chain, and the chains of a
document are its signatures. Boilerplate without running text leaves few.
Where common words are missing, as in tables, word lists and other languages,
each word starts a chain.
Fingerprints are compared by the Jaccard similarity of their sets, which is
only computed where the sets' lengths allow some likeness. All steps are
DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import read_documents, whole_text

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au dans de des du elle en est et il la le les pour que qui sur un une "
    "das dem den der die ein eine er für ist mit nicht sie und von zu "
    "con del el las los no para por se su y"
).split()
CHAIN_WORDS = 2
#: Pieces of text between common words in which a chain's words are sought.
REACH = 4
#: A stretch of more characters without a common word has a chain from each of its words.
SPARSE = 100
#: Length partitions are this factor apart; sets further apart than LENGTH_PARTITIONS are not compared.
LENGTH_FACTOR = 2.0
LENGTH_PARTITIONS = 5
BLOCK_DOCUMENTS = 512
#: Most blocks that documents are laid out in; a row for each goes to every task.
MOST_BLOCKS = 50_000
#: Parts with about as many documents each, by quantiles of doc_id.
PARTS = 128

LETTER = r"[\p{L}\p{N}]"
ANCHOR = rf"(?<!{LETTER})({'|'.join(sorted(COMMON_WORDS, key=len, reverse=True))})(?!{LETTER})"
BEFORE, AFTER = "\x01", "\x02"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column) -> Column:
    """Sorted distinct hashes of a text's chains.

    The start of a text counts as a common word, so every text with a
    content word has a chain. In a text without common words, and in long
    stretches without them, every word starts a chain, so that the signatures
    cover the whole text. A text without any word is its own only signature.
    """
    marked = F.regexp_replace(F.translate(F.lower(text), BEFORE + AFTER, "  "), ANCHOR, f"{BEFORE}$1{AFTER}")
    parts = F.split(F.concat(F.lit(AFTER), marked), BEFORE)
    letters = rf"{LETTER}+(?:[^\p{{L}}\p{{N}}]+{LETTER}+){{0,{CHAIN_WORDS - 1}}}"

    def chain(anchor: Column, following: Column) -> Column:
        words = F.regexp_extract(F.array_join(following, " "), rf"^[^\p{{L}}\p{{N}}]*({letters})", 1)
        return F.when(words != "", F.hash(anchor, F.regexp_replace(words, r"[^\p{L}\p{N}]+", " ")))

    def from_each_word(stretch: Column) -> Column:
        words = F.regexp_extract_all(stretch, F.lit(f"({LETTER}+)"), F.lit(1))
        return once(words, lambda own: F.transform(own, lambda _, i: F.hash(F.lit(""), F.array_join(F.slice(own, i + 1, CHAIN_WORDS), " "))))

    def chains(parts: Column) -> Column:
        anchors = F.transform(parts, lambda p: F.substring_index(p, AFTER, 1))
        between = F.transform(parts, lambda p: F.substring_index(p, AFTER, -1))

        def found(own: Column) -> Column:
            behind = F.transform(anchors, lambda a, i: chain(a, F.slice(own, i + 1, REACH)))
            sparse = F.filter(own, lambda p: (F.size(own) == 1) | (F.char_length(p) > SPARSE))
            return F.concat(F.array_compact(behind), F.flatten(F.transform(sparse, from_each_word)))

        return F.array_sort(F.array_distinct(once(between, found)))

    return once(once(parts, chains), lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.hash(text))))


def fingerprint(found: Column) -> Column:
    """A signature set as text: hexadecimal hashes joined by blanks."""
    return F.array_join(F.transform(found, lambda x: F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))))), " ")


def length_partition(found: Column) -> Column:
    return F.floor(F.log(F.size(found).cast("double")) / math.log(LENGTH_FACTOR))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths are too far apart to be alike."""
    shared = F.size(F.array_intersect(a, b))
    near = F.abs(length_partition(a) - length_partition(b)) <= LENGTH_PARTITIONS
    return F.when(near, shared / (F.size(a) + F.size(b) - shared)).otherwise(0.0)


def part_of(value: Column, borders: list[int], first: int = 0) -> Column:
    """How many of the ascending ``borders`` are at most ``value``, by halving them."""
    if not borders:
        return F.lit(first)
    half = len(borders) // 2
    below = part_of(value, borders[:half], first)
    return F.when(value < F.lit(borders[half]), below).otherwise(part_of(value, borders[half + 1 :], first + half + 1))


def block_of(rows: DataFrame) -> Column:
    """Number of the block that a row's ``place`` lies in, ascending with it.

    Quantiles cut the places into PARTS parts with about as many rows each,
    and each part into blocks of equal width. However unevenly the places
    lie, no block holds more than one part's rows, but for repeated places.
    """
    shares = [i / PARTS for i in range(PARTS + 1)]
    borders, n = rows.agg(F.percentile_approx("place", shares, 100 * PARTS), F.count("*")).first()
    borders = sorted(set(borders or [0]))
    blocks = min(MOST_BLOCKS // PARTS, max(1, math.ceil(n / PARTS / BLOCK_DOCUMENTS)))
    part = part_of(F.col("place"), borders[1:])
    if blocks == 1:
        return part.cast("long")
    low = F.array(*map(F.lit, borders))
    width = F.array(*[F.lit(float(max(1, high - low))) for low, high in zip(borders, [*borders[1:], borders[-1]])])
    step = once(part, lambda p: F.struct(p.alias("part"), (F.col("place") - low[p]).alias("inside"), width[p].alias("width")))
    return once(step, lambda s: s["part"] * F.lit(blocks) + F.least(F.floor(s["inside"] * blocks / s["width"]), F.lit(blocks - 1))).cast("long")


def with_next(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the next row in descending order of ``place``; after the last comes the first.

    Rows are laid out in blocks of neighbouring places. The first row of each
    block also visits the block before it, so no order over all rows is
    needed. There are at most MOST_BLOCKS of them, and only one small row for
    each meets in one task and is broadcast.
    """
    rows = rows.withColumn("block", block_of(rows))
    tops = rows.groupBy("block").agg(F.max("place").alias("top"))
    upward = Window.orderBy("block")
    everything = upward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tops = tops.withColumn("above", F.coalesce(F.lead("block").over(upward), F.first("block").over(everything)))
    own = F.struct(F.col("block").alias("at"), F.lit(False).alias("visits"))
    visit = F.struct(F.col("above").alias("at"), F.lit(True).alias("visits"))
    placed = rows.join(F.broadcast(tops), "block")
    placed = placed.withColumn("seat", F.explode(F.when(F.col("place") == F.col("top"), F.array(own, visit)).otherwise(F.array(own))))
    placed = placed.withColumn("at", F.col("seat.at")).withColumn("visits", F.col("seat.visits"))
    order = Window.partitionBy("at").orderBy("visits", F.col("place").desc(), "tie")
    ahead = placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return ahead.where("not visits").drop("block", "top", "above", "seat", "at", "visits")


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every row, and tell how it stands a heavy edit.

    The edited text keeps the first half and goes on with the start of the
    next document in descending order of doc_id. Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and the likeness of the document's
    fingerprint to the edited text's and to the next document's. Null counts
    as an empty text. Rows that repeat a doc_id follow each other.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    rows = rows.withColumn("place", F.coalesce("doc_id", F.lit(-1).cast("long"))).withColumn("tie", F.xxhash64("text"))
    rows = with_next(rows.withColumn("own", signatures(F.col("text"))), ["text", "own"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    rows = rows.withColumn("changed", signatures(F.col("edited")))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents of a folder."""
    return fingerprints(read_documents(spark, data_dir))
