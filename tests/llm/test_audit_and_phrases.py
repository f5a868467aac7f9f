from itertools import permutations

from pyspark.sql import functions as F

from shoplens.llm import filter_audit, phrase_index
from shoplens.llm.tables import ship_package
from tests.llm.samples import odd_texts, prose, table


def ascii_words(text):
    return "".join(c.lower() if c.isascii() else c if ord(c) > 127 else " " for c in "".join(c if ord(c) > 127 or c.isalnum() else " " for c in text or "")).split(" ")


def plain_words(text):
    return [w for w in ascii_words(text) if w]


def expected_hits(texts, items):
    out = []
    for i, text in enumerate(texts):
        words, hit, found = plain_words(text), set(), set()
        for item_id, item in items:
            own = plain_words(item)
            width = min(10, len(own))
            windows = {tuple(own[k : k + width]) for k in range(len(own) - width + 1)} if own else set()
            for k in range(len(words)):
                if tuple(words[k : k + width]) in windows:
                    hit.update(range(k, k + width))
                    found.add(item_id)
        out.append((i, len(words), len(hit), sorted(map(str, found))))
    return out


def contamination_case():
    items = [(10, prose(40, 31)), (9, prose(14, 32)), (2, "Only Three-Words"), (3, None), (4, " .. "), (5, prose(40, 31)[30:]), (5, "lamp lamp lamp")]
    whole, short = items[0][1], items[1][1].split()
    texts = odd_texts() + [
        f"{prose(30, 1)} {whole} {prose(9, 2)} {whole}",
        f"x {whole[20:150].upper()}; y",
        " ".join(short[:6] + ["added"] + short[6:]),
        "say only three, words",
        "lamp " * 50,
        " ".join(short[:9]),
        # The first half of a passage ends one document, the rest begins the next.
        " ".join(short[:5]),
        " ".join(short[5:]),
    ]
    return texts, items


def test_contamination_matches_brute_force(spark, monkeypatch):
    ship_package(spark)
    texts, items = contamination_case()
    benchmark = spark.createDataFrame(items + items[:2], "item_id long, text string")
    for block in (phrase_index.BLOCK_BYTES, 2_000):
        monkeypatch.setattr(phrase_index, "BLOCK_BYTES", block)
        monkeypatch.setattr(phrase_index, "BATCH_WORDS", block)
        got = phrase_index.contamination(table(spark, texts), benchmark).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got) == expected_hits(texts, items)
    loose = {r.doc_id: r.n_loose_items for r in got}
    first = len(odd_texts())
    assert loose[first + 2] == 1 and loose[first + 5] == loose[first + 6] == loose[first + 7] == 0


def test_contamination_without_rows(spark):
    docs, items = table(spark, ["one two"]), spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert phrase_index.contamination(docs.limit(0), items).count() == 0
    row = phrase_index.contamination(docs, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.n_loose_items) == (2, 0, [], 0)
    twice = phrase_index.contamination(docs.union(docs), items).collect()
    assert [(r.doc_id, r.n_hit) for r in twice] == [(0, 1), (0, 1)]


def expected_audit(texts, sources, good, toxic):
    fails = []
    for i, text in enumerate(texts):
        text = text or ""
        words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in text).split(" ") if w]
        capitals = sum("A" <= c <= "Z" for c in text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * capitals > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": text in [t or "" for t in texts[:i]],
        }
        fails.append({name for name, failed in checks.items() if failed})
    rows, shapley = {}, {}
    for part in {s or "" for s in sources}:
        own = [i for i, s in enumerate(sources) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] and i not in left for i in own)
                left -= gone
                unique = sum(fails[i] == {name} for i in own)
                rows[part, "".join(order), step] = (len(left), len(gone), redundant, unique, len(gone & good), len(gone & toxic))
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
    return sorted((*key, *value, shapley[key[0], key[1][key[2] - 1]]) for key, value in rows.items())


def test_filter_audit_matches_brute_force(spark):
    ship_package(spark)
    texts = odd_texts() + [prose(250, 7), "A B C " * 100, prose(300, 8) + " $", prose(250, 7), "\x0b one\x0btwo " * 99, ""]
    sources = (["a", None, "b", ""] * len(texts))[: len(texts)]
    labels = spark.createDataFrame([(i, i % 2, i % 3) for i in range(len(texts))] + [(1, 0, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(table(spark, texts, sources), labels).collect()
    good, toxic = {i for i in range(len(texts)) if i % 2}, {i for i in range(len(texts)) if i % 3 == 1}
    assert sorted(map(tuple, got)) == expected_audit(texts, sources, good, toxic)


def test_filter_audit_of_odd_tables(spark):
    labels = spark.createDataFrame([(0, None, None)], "doc_id long, quality int, toxic int")
    docs = table(spark, ["same", "same"])
    assert filter_audit.filter_interactions(docs.limit(0), labels).count() == 0
    # Rows that repeat an id, or have none, are no copies of each other.
    repeated = docs.where("doc_id = 0").union(docs.where("doc_id = 0"))
    for rows in (repeated, docs.withColumn("doc_id", F.lit(None).cast("long"))):
        assert filter_audit.failed_filters(rows).where("E").count() == 0
