import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import near_dedup, repeat_removal
from shoplens.llm.components import connected_components
from shoplens.llm.suffix_arrays import permuted_common_prefixes, suffix_array
from shoplens.llm.tables import ship_package
from shoplens.session import shared_dir
from tests.llm.samples import odd_texts, prose, table


def word_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(texts):
    sets = [word_shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return [(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


def test_near_copies_match_brute_force(spark):
    ship_package(spark)
    texts = odd_texts()
    for seed in range(12):
        words = prose(90, seed % 3 + 20).split()
        words[seed * 7 % 80] = f"edit{seed}"
        texts.append(" ".join(words).upper() if seed % 2 else " ".join(words))
    got = near_dedup.near_copies(table(spark, texts)).collect()
    assert sorted(map(tuple, got)) == expected_components(texts)


def test_near_copies_of_no_rows(spark):
    docs = table(spark, ["one"]).limit(0)
    assert near_dedup.drop_near_copies(docs).columns == docs.columns
    assert near_dedup.drop_near_copies(docs).count() == 0


def test_near_copies_are_linked_when_a_hub_is_drawn_twice(spark):
    ship_package(spark)
    shared_dir(spark)
    draws = [F.xxhash64("id", F.lit(turn)).alias(f"turn_{turn}") for turn in range(2)]
    ids = spark.range(50).select("id", *draws).collect()
    hub = min(ids, key=lambda r: max(r.turn_0, r.turn_1))
    a, b = [r.id for r in ids if r.turn_0 > hub.turn_0 and r.turn_1 > hub.turn_1][:2]
    base = prose(80, 1)
    docs = spark.createDataFrame([(hub.id, prose(80, 2)), (a, base), (b, base + " end")], "doc_id long, text string")
    # Made-up equal signatures put all three into the same buckets.
    classes = docs.select(F.col("doc_id").alias("class_id"), F.lit(bytes(4 * near_dedup.HASHES)).alias("signature"))
    got = {r.class_id: r.component for r in near_dedup.class_links(docs, classes).collect()}
    assert got == {hub.id: hub.id, a: min(a, b), b: min(a, b)}


def test_tiles_join_what_all_pairs_join(spark, monkeypatch):
    ship_package(spark)
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 8_000)
    base = prose(90, 3).split()
    texts = [" ".join(base[: 60 + i]) for i in range(30)] + [prose(70, 90 + i) for i in range(4)]
    sets = [near_dedup.shingle_set(t) for t in texts]
    factors = near_dedup.hash_factors()
    rows = [(i, near_dedup.signature(s, factors).tobytes(), s.tobytes()) for i, s in enumerate(sets)]
    known = spark.createDataFrame(rows, "class_id long, signature binary, shingles binary")
    # The first five are one component already, and two buckets overlap in a few members.
    component = [i if i > 4 else 0 for i in range(34)]
    buckets = [(i, bucket, component[i], len(sets[i]), len(sets[i])) for i in range(34) for bucket in (1, 2) if (i < 20, i > 12)[bucket - 1]]
    members = spark.createDataFrame(buckets, "class_id long, bucket long, component long, size long, common long")
    links = near_dedup.tiled_links(members, known.drop("shingles"), known.drop("signature"))
    got = {(max(r.a, r.b), min(r.a, r.b)) for r in links.collect()}
    pairs = [(i, j) for i in range(34) for j in range(i)]
    want = {(i, j) for i, j in pairs if 4 * len(set(sets[i]) & set(sets[j])) >= 3 * len(set(sets[i]) | set(sets[j]))}
    before = {(i, 0) for i in range(1, 5)}
    joined = [dict(connected_components(spark.createDataFrame(sorted(x | before), "a long, b long")).collect()) for x in (want, got)]
    assert got < want and joined[0] == joined[1]
    assert not any(component[i] == component[j] for i, j in got)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("letters", [b"ab", b"abcdefz", b"a"])
def test_suffix_array_matches_sorting(letters):
    pick = random.Random(5)
    for size in (1, 2, 7, 150):
        text = bytes(pick.choice(letters) for _ in range(size)) * 2
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, 1000)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = permuted_common_prefixes(data, order, 100)
        for a, b in zip(order, order[1:]):
            n = 0
            while n < min(len(text) - max(a, b), 100) and text[a + n] == text[b + n]:
                n += 1
            assert shared[b] == n


def without_repeats(texts):
    seen, out = set(), []
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(raw[k : k + 100])
        left = bytes(c for c, g in zip(raw, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        out.append((i, len(raw), sum(gone), spans, hashlib.sha256(left).hexdigest(), left))
    return out


def test_repeats_match_brute_force(spark, monkeypatch):
    ship_package(spark)
    shared = prose(60, 9)
    texts = odd_texts() + [f"{i} {shared} {prose(i, i)} {shared[50:]}" for i in range(20)]
    got = repeat_removal.remove_repeats(table(spark, texts)).collect()
    assert sorted(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got) == without_repeats(texts)
    assert repeat_removal.remove_repeats(table(spark, ["x"]).limit(0)).count() == 0


def test_a_line_in_many_surroundings_is_spread_over_shards(spark, monkeypatch):
    ship_package(spark)
    scan, limit = repeat_removal.later_strings, 4_000

    def bounded(texts, places, firsts):
        assert sum(map(len, texts)) < 3 * limit
        return scan(texts, places, firsts)

    monkeypatch.setattr(repeat_removal, "SHARD_BYTES", limit)
    monkeypatch.setattr(repeat_removal, "later_strings", bounded)
    line, passage = prose(40, 5)[:90], prose(60, 6)[:160]
    texts = [f"{prose(30, 2 * i)}\n{line}\n{prose(30, 2 * i + 1 - i % 5 // 4)}{passage}{i}" for i in range(300)]
    texts += odd_texts() + [f"{i} {line} " * 60 for i in range(3)]
    got = repeat_removal.remove_repeats(table(spark, texts)).collect()
    assert sorted(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got) == without_repeats(texts)


def test_only_strings_that_fit_their_piece_are_compared(monkeypatch):
    compared = []

    def counted(data, suffixes, depth):
        compared.append(len(suffixes))
        return permuted_common_prefixes(data, suffixes, depth)

    monkeypatch.setattr(repeat_removal, "permuted_common_prefixes", counted)
    text = np.random.default_rng(2).integers(97, 123, 120, dtype=np.uint8).tobytes()
    found = repeat_removal.later_strings([text, text[::-1], text[5:]], np.array([1, 2, 3]), np.array([0, 0, 40]))
    assert [x.tolist() for x in found] == [[3], [40], [155]]
    assert compared == [21 + 21 + 16]
