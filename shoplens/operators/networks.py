"""Countries of users that the lookup does not list, from their nearest listed network.

A network is all addresses that share their first n bits. The prefix table
holds every network with a listed address, and how many of its addresses each
country has. If an address shares n bits with a listed one, it also shares any
fewer. So the longest match is found by halving: five joins with one row for
each user, instead of a row for each user and length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.clicks import lookup_field

ADDRESS_BITS = 32
#: Four numbers from 0 to 255 without leading zeros.
IPV4_TEXT = r"^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.(?!\z)|\z)){4}\z"


def ipv4_number(ip: str) -> Column:
    """The address as a number from 0 to 2^32 - 1; null for other text."""
    parts = F.split(ip, r"\.")
    number = reduce(lambda high, i: high * 256 + F.get(parts, F.lit(i)).cast("long"), range(4), F.lit(0).cast("long"))
    return F.when(F.col(ip).rlike(IPV4_TEXT), number)


def network(address: str, bits: Column) -> Column:
    """The first ``bits`` bits of an address."""
    return F.call_function("shiftright", F.col(address), (ADDRESS_BITS - bits).cast("int"))


def listed_addresses(lookup: DataFrame) -> DataFrame:
    """Distinct (address, country) of the lookup's rows with a country and an IPv4 address."""
    rows = lookup.select(lookup_field("ip").alias("ip"), lookup_field("country").alias("country"))
    rows = rows.select(ipv4_number("ip").alias("address"), "country")
    return rows.where("address is not null and country is not null").distinct()


def prefix_table(listed: DataFrame) -> DataFrame:
    """(bits, network, countries, n_addresses) of all networks of 0 to 31 bits with a listed address.

    ``countries`` has, for each country listed in the network, its number of
    addresses there, so it is no longer than the list of countries.
    """
    lengths = F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS - 1))).alias("bits")
    single = listed.groupBy("address").agg(F.collect_list("country").alias("own"))
    spread = single.select("address", "own", lengths).withColumn("network", network("address", F.col("bits")))
    held = spread.groupBy("bits", "network").agg(F.count("*").alias("n_addresses"))
    named = spread.select("bits", "network", F.explode("own").alias("country")).groupBy("bits", "network", "country").agg(F.count("*").alias("n"))
    countries = named.groupBy("bits", "network").agg(F.collect_list(F.struct("country", "n")).alias("countries"))
    return held.join(countries, ["bits", "network"])


def longest_match(users: DataFrame, prefixes: DataFrame, least: int = 1) -> DataFrame:
    """Add ``bits`` to ``users`` (address, ...): the longest network with at least ``least`` listed addresses.

    It is 0 where not even the whole address space has that many.
    """
    known = prefixes.where(F.col("n_addresses") >= least).select("bits", "network", F.lit(True).alias("found"))
    placed = users.withColumn("low", F.lit(0))
    for step in (16, 8, 4, 2, 1):
        tried = placed.withColumn("bits", F.col("low") + step).withColumn("network", network("address", F.col("low") + step))
        low = F.when(F.col("found"), F.col("bits")).otherwise(F.col("low")).alias("low")
        placed = tried.join(known, ["bits", "network"], "left").select(*users.columns, low)
    return placed.withColumnRenamed("low", "bits")


def locate_users(clicks: DataFrame, lookup: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Country and prefix_length of every clicking IPv4 user that the lookup does not list.

    ``prefixes`` is the lookup's ``prefix_table``. The country is null where the
    nearest network has addresses in several; both are null without any network.
    """
    users = clicks.select(lookup_field("customer_ip").alias("customer_ip")).distinct()
    users = users.withColumn("address", ipv4_number("customer_ip")).where("address is not null")
    users = users.join(listed_addresses(lookup).select("address").distinct(), "address", "left_anti")
    matched = longest_match(users, prefixes).withColumn("network", network("address", F.col("bits")))
    only = F.when(F.size("countries") == 1, F.col("countries")[0]["country"])
    length = F.when(F.col("n_addresses").isNotNull(), F.col("bits")).cast("int")
    return matched.join(prefixes, ["bits", "network"], "left").select(
        "customer_ip", only.alias("country"), length.alias("prefix_length")
    )


def hidden_user_accuracy(lookup: DataFrame, prefixes: DataFrame) -> DataFrame:
    """How well listed users are located when their own rows are hidden, one user at a time.

    Returns one row: n_users, n_located (a single country was found), n_right
    (it is one that the lookup gives them) and share_right of all users. The
    hidden rows are taken out of the counts of the user's network.
    """
    own = listed_addresses(lookup).groupBy("address").agg(F.collect_set("country").alias("own"))
    matched = longest_match(own, prefixes, least=2).withColumn("network", network("address", F.col("bits")))
    placed = matched.join(prefixes, ["bits", "network"])
    others = F.filter("countries", lambda c: c["n"] > F.array_contains("own", c["country"]).cast("int"))
    guessed = placed.select("own", F.when(F.size(others) == 1, others[0]["country"]).alias("country"))
    right = F.count_if(F.array_contains("own", F.col("country")))
    return guessed.agg(
        F.count("*").alias("n_users"),
        F.count("country").alias("n_located"),
        right.alias("n_right"),
        F.try_divide(right, F.count("*")).alias("share_right"),
    )
