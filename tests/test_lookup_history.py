"""Answers worked out by hand for reports on the lookup's history and on products clicked together."""

import datetime as dt

from shoplens import schemas
from shoplens.operators import reports
from shoplens.operators.lookup import lookup_history


def click(time, user, product="p", spent=1):
    url = f"http://www.example.com/?product={product}&type=t"
    return ("2026-03-02", time, "192.0.2.1", "GET", user, url, spent, "search", "mobile")


def test_clicks_count_under_the_state_of_their_time(spark):
    # Made-up entries: user 1 moves from A to B at noon; user 2 is listed from noon on, and loses its state an hour later.
    lookup = spark.createDataFrame([("1", "UK", "A", "", "", ""), ("1 ", "UK", "C", "", "", "")], schemas.LOOKUP)
    noon = dt.datetime(2026, 3, 2, 12)
    loads = [
        (1, noon, "1", "UK", "X"),
        (2, noon, "1", "UK", "B"),
        (3, noon, "2", "USA", "N"),
        (4, noon + dt.timedelta(hours=1), "2", "USA", ""),
    ]
    loads = spark.createDataFrame(loads, "change_id long, loaded_at timestamp, ip string, country string, state string")
    clicks = [
        click("11:59:59", "1", spent=5), click("12:00:00", "1 ", spent=7), click("12:00:00", "1", spent=None),
        click("11:00:00", "2"), click("12:30:00", "2", spent=2), click("13:00:00", "2", spent=None), click("9:5:3", "1"),
        click("12:00:00", "3"), click("12:00:00", None),
    ]
    clicks = spark.createDataFrame(clicks, schemas.CLICKS)
    rows = {tuple(r) for r in reports.region_time_as_of(clicks, lookup_history(lookup, loads)).collect()}
    assert rows == {("UK", "A", 1, 5), ("UK", "B", 2, 7), ("USA", "N", 1, 2), ("USA", None, 1, None)}


def test_lift_of_product_pairs(spark):
    # Four users: 1 and 2 click a and b, 3 clicks a only, 4 clicks c only.
    pairs = [("1", "a"), ("1", "a"), ("1 ", "b"), ("2", "b"), ("2", "a"), ("3", "a"), ("4", "c"), (None, "a"), ("", "c")]
    clicks = spark.createDataFrame([click("10:00:00", user, product) for user, product in pairs], schemas.CLICKS)
    rows = [tuple(r) for r in reports.products_clicked_together(clicks).collect()]
    assert rows == [("a", "b", 2, 2 * 4 / (3 * 2))]
    assert reports.products_clicked_together(clicks.limit(0)).collect() == []
