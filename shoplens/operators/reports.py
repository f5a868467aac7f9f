"""Batch reports over the click log and the IP lookup.

Every function takes DataFrames and returns a DataFrame; none does I/O, so
each one serves tables and (where Spark supports the aggregate) streams.

Scale notes. All grouping goes through Spark's hash aggregate with a
map-side partial step, so a hot key (a crawler IP holding a tenth of the
log) is reduced to one row per task before the shuffle. Distinct counts
use Spark's expand-based rewrite, which also dedups map-side. Joins with
the lookup aggregate the click side to one row per user first, so the
join sees users, not clicks; adaptive execution picks broadcast or
sort-merge from the measured size and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.clicks import click_date, event_time, lookup_field, trimmed, user_key
from shoplens.functions.urls import url_domain, url_product, url_product_type, url_tokens

DEFAULT_PRODUCT = "eyewear"


def _sum_time(c: str = "time_spent") -> Column:
    # A 64-bit sum: nulls ignored, null when every value is null.
    return F.sum(F.col(c).cast("bigint"))


# -- projections and filters ------------------------------------------------


def project_measure(clicks: DataFrame, key: str = "customer_ip") -> DataFrame:
    """(key, time_spent): a grouping key and the one measure of a click."""
    return clicks.select(key, F.col("time_spent").try_cast("int").alias("time_spent"))


def filter_product(clicks: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Clicks whose URL's first query parameter equals ``product`` exactly."""
    return clicks.where(url_product("url") == F.lit(product))


def flatten_clicks(clicks: DataFrame) -> DataFrame:
    """Replace the URL by domain, product and product type (11 columns)."""
    cols = []
    for name in schemas.FLAT_FIELDS:
        if name == "domain":
            cols.append(url_domain("url").alias("domain"))
        elif name == "product":
            cols.append(url_product("url").alias("product"))
        elif name == "product_type":
            cols.append(url_product_type("url").alias("product_type"))
        else:
            cols.append(F.col(name))
    return clicks.select(*cols)


def url_fields(clicks: DataFrame) -> DataFrame:
    """Domain, product and product type of every distinct URL."""
    urls = clicks.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select(
        "url",
        url_domain("url").alias("domain"),
        url_product("url").alias("product"),
        url_product_type("url").alias("product_type"),
    )


def url_token_table(clicks: DataFrame) -> DataFrame:
    """Flat-export tokens of every distinct URL."""
    urls = clicks.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_tokens("url").alias("tokens"))


def click_event_times(clicks: DataFrame) -> DataFrame:
    """One UTC timestamp per distinct (access_date, access_time) pair."""
    pairs = clicks.select("access_date", "access_time").distinct()
    return pairs.withColumn("event_ts", event_time("access_date", "access_time"))


def clean_lookup_keys(lookup: DataFrame, *extra: str) -> DataFrame:
    """Lookup (ip, country, extra...) trimmed of spaces and CRs; null keys dropped."""
    cols = [lookup_field(c).alias(c) for c in ("ip", "country", *extra)]
    return lookup.select(*cols).where(F.col("ip").isNotNull() & F.col("country").isNotNull())


def ip_countries(lookup: DataFrame) -> DataFrame:
    """Distinct (ip, country) pairs: each user counts once per listed country."""
    return clean_lookup_keys(lookup).distinct()


# -- joins --------------------------------------------------------------------


def join_country(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach lookup country, state and city to each click by IP.

    Inner equi-join on trimmed IPs: clicks without a lookup row drop out and
    a repeated lookup IP repeats the click.
    """
    lk = lookup.select(
        lookup_field("ip").alias("_ip"),
        lookup_field("country").alias("country"),
        lookup_field("state").alias("state"),
        lookup_field("city").alias("city"),
    ).where(F.col("_ip").isNotNull())
    c = clicks.withColumn("_ip", trimmed("customer_ip", " \r"))
    joined = c.join(lk, "_ip", "inner")
    return joined.select(*schemas.CLICK_FIELDS, "country", "state", "city")


# -- aggregates ---------------------------------------------------------------


def users_per_country(lookup: DataFrame) -> DataFrame:
    """Lookup rows with an IP per country; repeats count each time."""
    lk = lookup.select(lookup_field("ip").alias("ip"), lookup_field("country").alias("country"))
    return lk.groupBy("country").agg(F.count("ip").alias("n_users"))


def distinct_users_per_country(lookup: DataFrame) -> DataFrame:
    """Distinct IPs per country; an IP under two countries counts in each."""
    lk = lookup.select(lookup_field("ip").alias("ip"), lookup_field("country").alias("country"))
    return lk.groupBy("country").agg(F.count_distinct("ip").alias("n_users"))


def product_searches(clicks: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Clicks on one product; no match gives no row."""
    return (
        filter_product(clicks, product)
        .select(F.lit(product).alias("product"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("n_searches"))
    )


def product_searchers(clicks: DataFrame, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Distinct users with a click on one product; no match gives no row."""
    return (
        filter_product(clicks, product)
        .select(F.lit(product).alias("product"), user_key().alias("user"))
        .where(F.col("user").isNotNull())
        .groupBy("product")
        .agg(F.count_distinct("user").alias("n_users"))
    )


def time_per_user(clicks: DataFrame) -> DataFrame:
    """64-bit total time per trimmed user; null when all values are null."""
    return (
        clicks.select(user_key().alias("customer_ip"), "time_spent")
        .where(F.col("customer_ip").isNotNull())
        .groupBy("customer_ip")
        .agg(_sum_time().alias("total_time"))
    )


def user_activity(clicks: DataFrame) -> DataFrame:
    """Clicks and total time per trimmed user."""
    return (
        clicks.select(user_key().alias("customer_ip"), "time_spent")
        .where(F.col("customer_ip").isNotNull())
        .groupBy("customer_ip")
        .agg(F.count(F.lit(1)).alias("n_clicks"), _sum_time().alias("total_time"))
    )


def time_per_user_country(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each user's total time under every country listing its IP.

    Totals are computed per user before the join, and the lookup is reduced
    to distinct (ip, country) pairs, so repeated lookup lines never inflate
    a total and a user listed under two countries gets the full total twice.
    """
    totals = time_per_user(clicks)
    pairs = ip_countries(lookup).withColumnRenamed("ip", "customer_ip")
    return totals.join(pairs, "customer_ip", "inner").select("customer_ip", "country", "total_time")


def country_time_totals(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicking users and their total time per lookup country."""
    per_user = time_per_user_country(clicks, lookup)
    return per_user.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("total_time").alias("total_time")
    )


def users_without_location(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicking users whose IP is in no lookup row, with clicks and time."""
    ips = lookup.select(lookup_field("ip").alias("customer_ip")).where(F.col("customer_ip").isNotNull())
    return user_activity(clicks).join(ips, "customer_ip", "left_anti")


def ips_in_many_countries(lookup: DataFrame) -> DataFrame:
    """Lookup IPs listed under two or more distinct countries."""
    return (
        ip_countries(lookup)
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("n_countries"), F.sort_array(F.collect_list("country")).alias("countries"))
        .where(F.col("n_countries") >= 2)
    )


def product_search_summary(clicks: DataFrame) -> DataFrame:
    """Clicks, distinct users and total time for every product."""
    return (
        clicks.select(url_product("url").alias("product"), user_key().alias("user"), "time_spent")
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("n_searches"),
            F.count_distinct("user").alias("n_users"),
            _sum_time().alias("total_time"),
        )
    )


def product_type_searches(clicks: DataFrame) -> DataFrame:
    """Clicks per (product, product type); the type may be null."""
    return (
        clicks.select(url_product("url").alias("product"), url_product_type("url").alias("product_type"))
        .where(F.col("product").isNotNull())
        .groupBy("product", "product_type")
        .agg(F.count(F.lit(1)).alias("n_searches"))
    )


def domain_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per shop domain (null for host-less URLs)."""
    return (
        clicks.select(url_domain("url").alias("domain"), user_key().alias("user"))
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("n_clicks"), F.count_distinct("user").alias("n_users"))
    )


def device_referrer_time(clicks: DataFrame) -> DataFrame:
    """Clicks and time per (device type, referrer), trimmed, nulls as values."""
    return (
        clicks.select(
            trimmed("device_type").alias("device_type"),
            trimmed("redirected_from").alias("redirected_from"),
            "time_spent",
        )
        .groupBy("device_type", "redirected_from")
        .agg(F.count(F.lit(1)).alias("n_clicks"), _sum_time().alias("total_time"))
    )


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``, whatever the session zone."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def hourly_device_hits(clicks: DataFrame) -> DataFrame:
    """Hits and time per device in each UTC clock hour with valid time."""
    ts = event_time("access_date", "access_time")
    return (
        clicks.select(ts.alias("event_ts"), trimmed("device_type").alias("device_type"), "time_spent")
        .where(F.col("event_ts").isNotNull())
        .select(hour_start(F.col("event_ts")).alias("hour_start"), "device_type", "time_spent")
        .groupBy("hour_start", "device_type")
        .agg(F.count(F.lit(1)).alias("n_hits"), _sum_time().alias("total_time"))
    )


def daily_country_users(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct active users per valid day and lookup country.

    (user, day) pairs are made distinct before the join, so the join sees
    each active user once per day rather than once per click.
    """
    active = (
        clicks.select(click_date("access_date").alias("access_date"), user_key().alias("customer_ip"))
        .where(F.col("access_date").isNotNull() & F.col("customer_ip").isNotNull())
        .distinct()
    )
    pairs = ip_countries(lookup).withColumnRenamed("ip", "customer_ip")
    return (
        active.join(pairs, "customer_ip", "inner")
        .groupBy("access_date", "country")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def top_product_per_user(clicks: DataFrame) -> DataFrame:
    """Each user's most clicked product; ties go to the smallest product."""
    counts = (
        clicks.select(user_key().alias("customer_ip"), url_product("url").alias("product"))
        .where(F.col("customer_ip").isNotNull() & F.col("product").isNotNull())
        .groupBy("customer_ip", "product")
        .agg(F.count(F.lit(1)).alias("n_clicks"))
    )
    best = F.min_by(F.struct("product", "n_clicks"), F.struct((-F.col("n_clicks")).alias("k"), F.col("product")))
    return counts.groupBy("customer_ip").agg(best.alias("b")).select(
        "customer_ip", F.col("b.product").alias("product"), F.col("b.n_clicks").alias("n_clicks")
    )


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """Collapse rows equal in all nine columns, counting the copies."""
    return clicks.groupBy(*schemas.CLICK_FIELDS).agg(F.count(F.lit(1)).alias("copies"))


def country_device_time(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicks and time per lookup country and trimmed device type.

    A click counts once under every distinct country of its user's IP.
    Clicks are first reduced to one row per (user, device), so the join
    with the lookup sees users rather than clicks.
    """
    per_user = (
        clicks.select(user_key().alias("customer_ip"), trimmed("device_type").alias("device_type"), "time_spent")
        .where(F.col("customer_ip").isNotNull())
        .groupBy("customer_ip", "device_type")
        .agg(F.count(F.lit(1)).alias("n"), _sum_time().alias("t"))
    )
    pairs = ip_countries(lookup).withColumnRenamed("ip", "customer_ip")
    return (
        per_user.join(pairs, "customer_ip", "inner")
        .groupBy("country", "device_type")
        .agg(F.sum("n").alias("n_clicks"), F.sum("t").alias("total_time"))
    )


def hourly_product_searches(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per product in each UTC clock hour."""
    ts = event_time("access_date", "access_time")
    return (
        clicks.select(ts.alias("event_ts"), url_product("url").alias("product"), user_key().alias("user"))
        .where(F.col("event_ts").isNotNull() & F.col("product").isNotNull())
        .select(hour_start(F.col("event_ts")).alias("hour_start"), "product", "user")
        .groupBy("hour_start", "product")
        .agg(F.count(F.lit(1)).alias("n_searches"), F.count_distinct("user").alias("n_users"))
    )


def referrer_product_mix(clicks: DataFrame) -> DataFrame:
    """Share of each referrer's product clicks that go to each product.

    Referrers are trimmed of spaces (empty is null, null is a group of its
    own); only clicks with a product count. The per-referrer totals are a
    second, tiny aggregate joined back on the referrer.
    """
    pairs = (
        clicks.select(trimmed("redirected_from").alias("redirected_from"), url_product("url").alias("product"))
        .where(F.col("product").isNotNull())
        .groupBy("redirected_from", "product")
        .agg(F.count(F.lit(1)).alias("n_clicks"))
    )
    totals = pairs.groupBy(F.col("redirected_from").alias("_ref")).agg(F.sum("n_clicks").alias("_total"))
    return pairs.join(totals, F.col("redirected_from").eqNullSafe(F.col("_ref")), "inner").select(
        "redirected_from", "product", "n_clicks", (F.col("n_clicks") / F.col("_total")).alias("share")
    )


def region_time_as_of(clicks: DataFrame, history: DataFrame) -> DataFrame:
    """Clicks and time per country and state, as the lookup stood when each click happened.

    ``history`` comes from ``lookup.lookup_history``. Clicks are summed per
    user and second before the join, so a user with very many clicks brings
    at most one row for each second.
    """
    seconds = (
        clicks.select(
            trimmed("customer_ip", " \r").alias("ip"), event_time("access_date", "access_time").alias("event_ts"), "time_spent"
        )
        .where(F.col("ip").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("ip", "event_ts")
        .agg(F.count(F.lit(1)).alias("n_clicks"), F.sum(F.col("time_spent").cast("bigint")).alias("total_time"))
    )
    started = F.col("valid_from").isNull() | (F.col("event_ts") >= F.col("valid_from"))
    open_still = F.col("valid_to").isNull() | (F.col("event_ts") < F.col("valid_to"))
    placed = seconds.join(history, "ip").where(started & open_still)
    return placed.groupBy("country", "state").agg(F.sum("n_clicks").alias("n_clicks"), F.sum("total_time").alias("total_time"))


def products_clicked_together(clicks: DataFrame) -> DataFrame:
    """Pairs of products that the same users click, with the lift over chance.

    Each user counts once per product, however often they click it. Pairs are
    counted within each task before the shuffle. The number of users is a
    single value that Spark computes first.
    """
    bought = clicks.select(user_key().alias("user"), url_product("url").alias("product"))
    bought = bought.where(F.col("user").isNotNull() & F.col("product").isNotNull()).distinct()
    users = bought.select(F.count_distinct("user")).scalar()
    single = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    left, right = (bought.select("user", F.col("product").alias(f"product_{x}")) for x in "ab")
    pairs = left.join(right, "user").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("n_users"))
    for x in "ab":
        pairs = pairs.join(single.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"n_{x}")), f"product_{x}")
    lift = F.col("n_users").cast("double") * users / (F.col("n_a").cast("double") * F.col("n_b"))
    return pairs.select("product_a", "product_b", "n_users", lift.alias("lift"))


VISIT_GAP_SECONDS = 1800


def visit_moments(clicks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Each user's clicks with the start of the visit they belong to, added up by second and product.

    Returns customer_ip, visit_start, day, event_ts, product, n (clicks) and time.
    A visit ends when the user's next click comes more than ``gap_seconds``
    later. Clicks without a user or a valid time are left out. Clicks are
    first added up by user, second and product. Windows then cover one user's
    day at most; what came before a day is carried over from a table with one
    row per user and day, so a crawler's clicks never meet in one task.
    """
    timed = clicks.select(
        user_key().alias("customer_ip"),
        event_time("access_date", "access_time").alias("event_ts"),
        url_product("url").alias("product"),
        "time_spent",
    ).where(F.col("customer_ip").isNotNull() & F.col("event_ts").isNotNull())
    moments = timed.groupBy("customer_ip", "event_ts", "product").agg(F.count("*").alias("n"), _sum_time().alias("time"))
    moments = moments.withColumn("day", F.floor(F.unix_seconds("event_ts") / 86400))

    by_day = Window.partitionBy("customer_ip").orderBy("day")
    in_day = Window.partitionBy("customer_ip", "day").orderBy("event_ts")
    days = moments.groupBy("customer_ip", "day").agg(F.max("event_ts").alias("last"))
    days = days.select("customer_ip", "day", F.lag("last").over(by_day).alias("day_before"))
    before = F.coalesce(F.lag("event_ts").over(in_day), F.col("day_before"))
    waited = F.unix_seconds("event_ts") - F.unix_seconds("before")
    starts = moments.join(days, ["customer_ip", "day"]).withColumn("before", before)
    starts = starts.withColumn("start", F.when(F.col("before").isNull() | (waited > gap_seconds), F.col("event_ts")))

    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    open_visits = starts.groupBy("customer_ip", "day").agg(F.max("start").alias("start"))
    open_visits = open_visits.select("customer_ip", "day", F.max("start").over(earlier).alias("open"))
    placed = starts.withColumn("own", F.max("start").over(in_day)).join(open_visits, ["customer_ip", "day"])
    return placed.select("customer_ip", F.coalesce("own", "open").alias("visit_start"), "day", "event_ts", "product", "n", "time")


def user_visits(clicks: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Length, clicks, products and time of each user's visits, as in ``visit_moments``."""
    products = visit_moments(clicks, gap_seconds).groupBy("customer_ip", "visit_start", "product").agg(
        F.max("event_ts").alias("end"), F.sum("n").alias("n"), F.sum("time").alias("time")
    )
    return products.groupBy("customer_ip", "visit_start").agg(
        F.max("end").alias("visit_end"),
        F.sum("n").alias("n_clicks"),
        F.count("product").alias("n_products"),
        F.sum("time").alias("total_time"),
    )


def returning_users(clicks: DataFrame) -> DataFrame:
    """Users by the day of their first click and each day on which they clicked.

    Clicks are reduced to one row per user and day before users are grouped,
    so a user's row holds days, not clicks.
    """
    active = clicks.select(user_key().alias("user"), click_date("access_date").alias("day"))
    active = active.where(F.col("user").isNotNull() & F.col("day").isNotNull()).distinct()
    users = active.groupBy("user").agg(F.min("day").alias("first_day"), F.collect_list("day").alias("days"))
    counts = users.select("first_day", F.explode("days").alias("day")).groupBy("first_day", "day").agg(F.count("*").alias("n_users"))
    first = counts.where("day = first_day").select("first_day", F.col("n_users").alias("all_users"))
    return counts.join(first, "first_day").select("first_day", "day", "n_users", (F.col("n_users") / F.col("all_users")).alias("share"))


def country_device_day_cube(clicks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Clicks and time for each of the eight subsets of country, device type and day.

    A subtotal has null in the columns it adds up and true in their ``all_``
    flags, so it differs from the row of a null value. A click counts under
    every country of its user, but once where countries are added up: those
    subtotals are taken before the join. Clicks are first added up by user,
    device and day, so neither part sees single clicks.
    """
    base = clicks.select(
        trimmed("customer_ip", " \r").alias("ip"),
        trimmed("device_type", " \r").alias("device_type"),
        click_date("access_date").alias("day"),
        "time_spent",
    )
    base = base.groupBy("ip", "device_type", "day").agg(F.count("*").alias("n"), _sum_time().alias("time"))
    placed = base.join(ip_countries(lookup), "ip", "left")

    def totals(rows: DataFrame, country: list[str]) -> DataFrame:
        sets = [[*country, "device_type", "day"], [*country, "device_type"], [*country, "day"], country]
        flags = [F.grouping(c).cast("boolean").alias(f"all_{name}") for c, name in (("device_type", "devices"), ("day", "days"))]
        grouped = rows.groupingSets([[F.col(c) for c in s] for s in sets], *country, "device_type", "day")
        return grouped.agg(*flags, F.sum("n").alias("n_clicks"), F.sum("time").alias("total_time"))

    by_country = totals(placed, ["country"]).withColumn("all_countries", F.lit(False))
    overall = totals(base, []).select("*", F.lit(None).cast("string").alias("country"), F.lit(True).alias("all_countries"))
    names = ["country", "device_type", "day", "all_countries", "all_devices", "all_days", "n_clicks", "total_time"]
    return by_country.select(*names).union(overall.select(*names))
