import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplens.llm import collocations
from shoplens.llm.tables import ship_package
from tests.llm.samples import odd_texts, table


def expected_collocations(texts, langs, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in zip(texts, langs):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lowered):
            words = tuple(w for w in re.split("[ \t]", piece) if w)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts.update((lang or "und", words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    rows = {}
    for (lang, words), a in frequent.items():
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        longer = [b for (other, w), b in frequent.items() if other == lang and len(w) > len(words) and f" {' '.join(words)} " in f" {' '.join(w)} "]
        if not any(100 * b >= 80 * a for b in longer):
            rows.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    return sorted(
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, found in rows.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    )


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_brute_force(spark, monkeypatch, small):
    ship_package(spark)
    pick = random.Random(3)
    words = ["a", "B", "c", "é", "dd", "x-y", "a.", "c,"]
    texts = odd_texts() + [" ".join(pick.choices(words, [9, 5, 4, 3, 2, 2, 1, 1], k=200)) for _ in range(12)]
    langs = (["en", None, "de", "en"] * len(texts))[: len(texts)]
    rows = [(i, *row, 1, "x") for i, row in enumerate(zip(texts, langs))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, phrase string")
    if small:
        # Small limits cut texts into many slices and make subtrees spill.
        monkeypatch.setattr(collocations, "HELD", 50)
        monkeypatch.setattr(collocations, "SLICE_WORDS", 700)
    got = collocations.collocations(docs, least=12, top=40).collect()
    assert sorted(map(tuple, got)) == expected_collocations(texts, langs, 12, 40)


def test_a_burst_trie_spills_every_phrase(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 8)
    trie, pick, bits, want, got = collocations.PhraseTrie(), random.Random(4), collocations.ID_BITS, Counter(), Counter()
    for word in (b"a", b"b", b"c", b"d"):
        trie.ids[word] = len(trie.ids) + 1
    for turn in range(5):
        phrases = [[pick.randint(1, 4) for _ in range(pick.choice([3, 4]))] for _ in range(200)]
        rest = [sum(i << (2 - at) * bits for at, i in enumerate(p[1:])) for p in phrases]
        trie.add("en", np.array([p[0] for p in phrases]), np.array(rest))
        want.update(" ".join(" abcd"[i] for i in p).encode() for p in phrases)
        for _, run, counts in trie.spill(0 if turn == 4 else 100):
            assert run == sorted(run)
            got.update(dict(zip(run, counts)))
    assert trie.split and not trie.held and got == want


def test_collocations_of_no_rows(spark):
    docs = table(spark, ["one two"]).selectExpr("*", "'en' as lang")
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs).count() == 0
