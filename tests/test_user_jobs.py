"""Jobs about users, against reference SQL and hand-made tables."""

import math
import os

import pytest
from pyspark.ml.recommendation import ALSModel

from shoplens.operators import day_summaries, networks, recommend, reports
from shoplens.plans import user_jobs
from shoplens.streaming.aggregates import clicks_from_messages
from tests.conftest import data_root
from tests.oracle import assert_same_rows, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["locate_unlisted_users", "returning_users", "country_device_day_cube"])
def test_matches_reference_sql(spark, name, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {folder}")
    assert_same_rows(getattr(user_jobs, name)(spark, path), path, reference_sql(name))


def located(spark, lookup, users):
    lookup = spark.createDataFrame(lookup, "ip string, country string")
    clicks = spark.createDataFrame([(u,) for u in users], "customer_ip string")
    prefixes = networks.prefix_table(networks.listed_addresses(lookup))
    found = networks.locate_users(clicks, lookup, prefixes).collect()
    return {r.customer_ip: (r.country, r.prefix_length) for r in found}, networks.hidden_user_accuracy(lookup, prefixes).first()


def test_users_get_the_country_of_their_nearest_network(spark):
    lookup = [("10.0.0.0", "UK"), ("10.0.0.0 ", "UK\r"), ("10.0.0.2", "USA"), ("10.0.1.0", "IND"), ("10.0.0.1", None), ("10.0.0.300", "CAN")]
    got, hidden = located(spark, lookup, ["10.0.0.1", "10.0.0.1", "10.0.0.3\r", "10.0.0.5", "10.0.1.128", "200.1.1.1", "010.0.0.1", "10.0.0.2", None, ""])
    assert got == {
        "10.0.0.1": ("UK", 31),
        "10.0.0.3": ("USA", 31),
        "10.0.0.5": (None, 29),
        "10.0.1.128": ("IND", 24),
        "200.1.1.1": (None, 0),
    }
    # Of three listed addresses, 10.0.0.0 and 10.0.0.2 are placed in each other's country, the third nowhere.
    assert tuple(hidden) == (3, 2, 0, 0.0)


def test_users_without_any_listed_network(spark):
    got, _ = located(spark, [(None, "UK")], ["1.2.3.4"])
    assert got == {"1.2.3.4": (None, None)}


def exact_periods(clicks, longest=30):
    """Distinct users per product and period, counted click by click."""
    seen = {}
    for r in day_summaries.summarize_days(clicks).select("day", "product").collect():
        seen.setdefault(r["product"], {})[r.day] = set()
    for r in reports.flatten_clicks(clicks).collect():
        day = next((d for d in seen.get(r["product"], ()) if str(d) == r.access_date), None)
        if day and (r.customer_ip or "").strip(" "):
            seen[r["product"]][day].add(r.customer_ip.strip(" "))
    out = {}
    for product, days in seen.items():
        for first in days:
            for last in days:
                if 0 <= (last - first).days < longest:
                    out[product, first, last] = len(set().union(*[u for d, u in days.items() if first <= d <= last]))
    return out


def test_period_users_are_within_five_percent(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/webclicks.parquet")
    feed = clicks_from_messages(spark.read.parquet(f"{sf_dir}/click_stream.parquet"))
    want = exact_periods(log.unionByName(feed.drop("msg_id")))
    got = {(r["product"], r.first_day, r.last_day): r.n_users for r in user_jobs.users_any_period(spark, sf_dir).collect()}
    assert got.keys() == want.keys() and len({first for _, first, _ in got}) > 3
    assert all(abs(n - want[key]) <= math.ceil(0.05 * want[key]) for key, n in got.items())


def test_an_update_changes_its_own_days_only(spark, tmp_path):
    def clicks(*rows):
        rows = [(day, user, f"http://a.com/?p={product}") for day, user, product in rows]
        return spark.createDataFrame(rows, "access_date string, customer_ip string, url string")

    table = str(tmp_path / "days")
    day_summaries.start_summaries(clicks(("2026-01-01", "u1", "a"), ("2026-01-02", "u1", "a"), ("2026-02-15", "u9", "a")), table)
    update = day_summaries.summary_updater(table)
    for _ in range(4):
        update(clicks(("2026-01-02", "u2", "a"), ("2026-01-02", "u1", "a"), ("x", "u3", "a")))
    update(clicks(("x", "u3", "a")))
    assert os.listdir(f"{table}/day=2026-01-01") == ["version=0"]
    # The historical version stays; of its own versions the updater keeps the last two.
    assert sorted(os.listdir(f"{table}/day=2026-01-02")) == ["version=0", "version=3", "version=4"]
    got = sorted((str(r.first_day), str(r.last_day), r.n_users) for r in day_summaries.period_users(day_summaries.read_summaries(spark, table)).collect())
    assert got == [("2026-01-01", "2026-01-01", 1), ("2026-01-01", "2026-01-02", 2), ("2026-01-02", "2026-01-02", 2), ("2026-02-15", "2026-02-15", 1)]


def test_cube_of_an_empty_log(spark, sf_dir):
    clicks, lookup = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("webclicks", "ip_lookup"))
    assert reports.country_device_day_cube(clicks.limit(0), lookup).count() == 0


def test_recommendations_are_new_complete_and_good(spark, sf_dir, tmp_path):
    clicks = spark.read.parquet(f"{sf_dir}/webclicks.parquet")
    clicked = {}
    for r in recommend.product_interest(clicks).collect():
        clicked.setdefault(r.user, set()).add(r["product"])
    catalogue = set().union(*clicked.values())
    out = str(tmp_path / "out")
    got = {}
    for r in user_jobs.recommend_products(spark, sf_dir, out_dir=out).collect():
        got.setdefault(r.customer_ip, {})[r["rank"]] = r["product"]
    assert got.keys() == {user for user, known in clicked.items() if known != catalogue}
    for user, best in got.items():
        assert sorted(best) == list(range(1, 1 + min(5, len(catalogue - clicked[user]))))
        assert len(set(best.values())) == len(best) and not clicked[user] & set(best.values())
    test = spark.read.parquet(out + "/test").first()
    assert test.n_users > 100 and test.share_model >= 0.9 * test.share_popular
    assert ALSModel.load(out + "/model").itemFactors.count() == len(catalogue)


def test_recommendations_follow_what_similar_users_click(spark):
    # Made-up users: two tastes, and one user of each who has not seen one product of it.
    tastes = ["abcd", "wxyz"]
    rows = [(f"{taste}{i}", p, 5) for taste in tastes for i in range(8) for p in taste if i or p not in "dz"]
    interest = recommend.with_ids(spark.createDataFrame(rows, "user string, product string, n long")).persist()
    best = recommend.best_new_products(recommend.fit_interest(interest), interest, 1)
    names = {r.product_id: r["product"] for r in interest.collect()}
    users = {r.user_id: r.user for r in interest.collect()}
    found = {users[r.user_id]: names[r.product_id] for r in best.collect()}
    assert (found["abcd0"], found["wxyz0"]) == ("d", "z") and len(found) == 16
    assert recommend.hidden_product_test(interest.limit(0)).first().n_users == 0
