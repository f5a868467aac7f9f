import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, source_mixing
from shoplens.llm.tables import ship_package
from shoplens.session import run_dir
from tests.llm.samples import odd_texts, prose, table


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    for text, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            yield doc_id, keep, len(members), doc_id == keep, hashlib.sha256(text.encode()).hexdigest()


def test_copies_match_brute_force(spark):
    ship_package(spark)
    texts = odd_texts() + odd_texts()[::-1]
    got = exact_dedup.copy_groups(table(spark, texts), F.col("doc_id") > 9).collect()
    assert sorted(map(tuple, got)) == sorted(expected_groups(enumerate(texts)))


def test_equal_digests_of_different_texts_are_not_merged(spark):
    ship_package(spark)
    docs = table(spark, ["one", "two"])
    got = exact_dedup.copy_groups(docs, F.col("doc_id") == 1, digest=lambda text: F.lit("same")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [(0, 0, 1), (1, 1, 1)]


def test_later_batches_are_checked_against_a_stored_snapshot(spark):
    ship_package(spark)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in odd_texts()]
    old = table(spark, odd_texts())
    path = run_dir(spark, "test_snapshot")
    exact_dedup.store_snapshot(old, path)
    for first, texts in [(100, ["new", "o n e", "new", None]), (200, [prose(60, 2) + " ", "漢字 😀 é", "漢字"]), (300, odd_texts())]:
        got = exact_dedup.known_copies(table(spark, texts, first=first), old, path).collect()
        keys = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
        assert sorted(map(tuple, got)) == [(first + i, bare.index(k)) for i, k in enumerate(keys) if k in bare]
    empty = run_dir(spark, "test_snapshot")
    exact_dedup.store_snapshot(old.limit(0), empty)
    assert exact_dedup.known_copies(old, old.limit(0), empty).count() == 0
    assert exact_dedup.known_copies(old.limit(0), old, path).count() == 0


def test_dropping_copies_keeps_columns_and_handles_no_rows(spark):
    ship_package(spark)
    docs = table(spark, odd_texts())
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({re.sub(r"\s", "", t or "") for t in odd_texts()})
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 5, 77, 3000])
def test_filter_knows_all_its_keys_and_few_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, n)
    built = exact_dedup.build_filter(keys)
    assert exact_dedup.may_contain(keys, *built).all()
    assert exact_dedup.may_contain(np.arange(20_000), *built).mean() < 0.01


def test_targets_share_the_excess_by_weight(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 1000), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    # 1,800 words by weights 3, 1, 2, 3: a stops at 200, b and c share 1,600 by 1 to 2 until b stops at 200.
    assert got == {"a": 200, "b": 200, "c": 1400, None: 0}


def test_mix_meets_targets_and_repeats_rows(spark):
    docs = table(spark, ["w " * (i % 40) for i in range(3000)])
    mix = source_mixing.mixed_copies(docs)
    rows = mix.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mixing.mixed_copies(docs.repartition(5)).collect()))
    assert all(r.taken == r["size"] * r.copies and r.copies <= 2 for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.target] += r.taken
    for target, words in taken.items():
        assert abs(words / target - 1) < 0.05
    out = source_mixing.mix_documents(docs)
    assert out.columns == docs.columns
    assert out.count() == sum(r.copies for r in rows)
    assert source_mixing.mix_documents(docs.limit(0)).count() == 0
