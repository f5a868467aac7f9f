"""Small document tables for the tests, with odd rows among them."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, score double, digest string, component string"


def table(spark: SparkSession, texts: list, sources: list | None = None, first: int = 0) -> DataFrame:
    """Documents with further columns whose names operators use inside."""
    sources = sources or ["a", None, "b"] * len(texts)
    rows = [(first + i, t, sources[i], 0.5, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(words: int, seed: int) -> str:
    pick = random.Random(seed)
    stems = ["river", "stone", "the", "of", "lamp", "green", "walk", "is", "cloud", "paper", "été", "in"]
    return " ".join(pick.choice(stems) + pick.choice(["", "s", "ing", "er"]) for _ in range(words))


def odd_texts() -> list:
    """Null, empty, blank and very short texts, copies, near copies, and one very long text."""
    base = prose(120, 1)
    edited = base.rsplit(" ", 2)[0] + " other end"
    return [None, "", " \n\t", "one", base, base, base.replace(" ", "  "), edited, prose(60, 2), "aa " * 400, prose(20_000, 3), "漢字 😀 é", base + "\n" + prose(80, 4)]
