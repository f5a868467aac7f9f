"""Paths and moves within visits, against brute force over the stored clicks and hand-made visits."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.functions.clicks import event_time, user_key
from shoplens.functions.urls import url_product
from shoplens.operators import visit_paths
from shoplens.plans import visit_jobs


def plain_visits(clicks):
    """Each visit as a sorted list of (second, product), built click by click."""
    rows = clicks.select(user_key().alias("u"), event_time("access_date", "access_time").alias("t"), url_product("url").alias("p"))
    users = defaultdict(set)
    for user, time, product in rows.where("u is not null and t is not null").collect():
        users[user].add((time.timestamp(), product))
    for moments in users.values():
        visit, before = [], None
        for time, product in sorted(moments, key=lambda m: (m[0], (m[1] or "").encode())):
            if before is not None and time - before > 1800:
                yield visit
                visit = []
            before = time
            if product is not None:
                visit.append((time, product))
        yield visit


def contains(visit, path):
    at = 0
    last = None
    for product in path:
        while at < len(visit) and not (visit[at][1] == product and (last is None or visit[at][0] > last)):
            at += 1
        if at == len(visit):
            return False
        last = visit[at][0]
    return True


def expected_paths(visits, least):
    """Level by level: a path can only be common if it is so without its first and its last product."""
    visits = [v for v in visits if v]
    singles = {(p,) for v in visits for _, p in v}
    level = {path for path in singles if sum(contains(v, path) for v in visits) >= least * len(visits)}
    out, single = {}, level
    while level:
        longer = {path + last for path in level for last in single if len(path) == 1 or path[1:] + last in level}
        counts = {path: sum(contains(v, path) for v in visits) for path in longer}
        level = {path for path, n in counts.items() if n / len(visits) >= least}
        out.update({"&".join(path): (counts[path], counts[path] / len(visits)) for path in level})
    return out


def test_paths_match_brute_force(spark, tiny_dir):
    clicks = spark.read.parquet(f"{tiny_dir}/webclicks.parquet")
    want = expected_paths(list(plain_visits(clicks)), 0.01)
    got = {r.path: (r.n_visits, r.share) for r in visit_jobs.frequent_product_paths(spark, tiny_dir).collect()}
    assert got == want and len(got) > 5


def made_clicks(spark, visits):
    rows = []
    for number, visit in enumerate(visits):
        for second, product in visit:
            time = f"{second // 3600:02d}:{second // 60 % 60:02d}:{second % 60:02d}"
            rows.append(("2026-01-01", time, f"user{number}", f"http://a.com/?p={product}" if product else "http://a.com/", 1))
    return spark.createDataFrame(rows, "access_date string, access_time string, customer_ip string, url string, time_spent int")


def test_clicks_of_one_second_have_no_order(spark):
    clicks = made_clicks(spark, [[(0, "a"), (0, "b"), (5, "a")], [(0, "b"), (9, None), (9, "a"), (9, "a")], [(0, None)], [(1, "c")]])
    sequences = visit_paths.visit_sequences(clicks)
    got = {r.path: r.n_visits for r in visit_paths.frequent_paths(sequences, 0.3).collect()}
    assert got == {"b&a": 2, "a&a": 1}
    assert {r.path for r in visit_paths.frequent_paths(sequences, 2 / 3).collect()} == {"b&a"}


def solved_ranks(visits, damping):
    moves, products = Counter(), set()
    for visit in visits:
        products.update(p for _, p in visit)
        moves.update((a, b) for (_, a), (_, b) in itertools.pairwise(visit) if a != b)
    names = sorted(products)
    flow = np.zeros((len(names), len(names)))
    for (a, b), n in moves.items():
        flow[names.index(b), names.index(a)] = n
    total = flow.sum(0)
    flow = np.where(total > 0, flow / np.where(total > 0, total, 1), 1 / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - damping * flow, np.full(len(names), (1 - damping) / len(names)))))


def test_flow_rank_solves_its_equations(spark, sf_dir):
    want = solved_ranks(plain_visits(spark.read.parquet(f"{sf_dir}/webclicks.parquet")), 0.85)
    got = {r["product"]: r.score for r in visit_jobs.product_flow_rank(spark, sf_dir).collect()}
    assert got == pytest.approx(want, rel=1e-4) and sum(got.values()) == pytest.approx(1)


def test_flow_rank_of_a_slow_cycle_and_of_nothing(spark):
    visits = [[(0, "a"), (1, "b")], [(0, "b"), (1, "a")], [(0, "c"), (1, "d"), (2, "d")], [(0, "e")]]
    clicks = made_clicks(spark, visits)
    scores, rounds = visit_paths.flow_rank(visit_paths.product_moves(clicks))
    assert {r["product"]: r.score for r in scores.collect()} == pytest.approx(solved_ranks(visits, 0.85), rel=1e-4)
    assert rounds > 5
    scores, rounds = visit_paths.flow_rank(visit_paths.product_moves(clicks.limit(0)))
    assert scores.count() == 0 and rounds == 0


def test_moves_from_stored_visits(spark, tmp_path):
    clicks = made_clicks(spark, [[(0, "a"), (1, "b"), (2, "b")], [(0, "b"), (9_000, "a")]])
    stored = visit_paths.product_moves(clicks, folder=str(tmp_path / "visits"))
    assert spark.read.parquet(str(tmp_path / "visits")).count() == 5
    assert sorted(map(str, stored.collect())) == sorted(map(str, visit_paths.product_moves(clicks).collect()))
    assert "url" not in stored._jdf.queryExecution().optimizedPlan().toString()
