"""The IP lookup across reloads: unique on (ip, country), or with its whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.functions.clicks import lookup_field

KEY = ["ip", "country"]
VALUES = [c for c in schemas.LOOKUP_FIELDS if c not in KEY]


def upsert_by_key(current: DataFrame, incoming: DataFrame, order_by=("loaded_at", "change_id")) -> DataFrame:
    """Merge reload lines into a lookup kept unique on (ip, country).

    All six fields are trimmed of spaces and carriage returns, empty as
    null; rows with a null key are dropped. A key present in ``incoming``
    takes the values of its row greatest in ``order_by``; other keys keep a
    ``current`` row. The winner is chosen with one grouped ``max_by`` over a
    priority struct (incoming beats current, then the load order, then the
    values themselves so reruns are deterministic). The aggregate is
    partial, so a key repeated many times is reduced before the shuffle.
    """
    def clean(df: DataFrame) -> list:
        return [lookup_field(c).alias(c) for c in schemas.LOOKUP_FIELDS]

    cur = current.select(
        *clean(current),
        F.lit(0).alias("_src"),
        *[F.lit(None).cast(incoming.schema[c].dataType).alias(c) for c in order_by],
    )
    inc = incoming.select(*clean(incoming), F.lit(1).alias("_src"), *[F.col(c) for c in order_by])
    both = cur.unionByName(inc).where(F.col("ip").isNotNull() & F.col("country").isNotNull())
    rank = F.struct("_src", *order_by, *VALUES)
    best = F.max_by(F.struct(*VALUES), rank).alias("_v")
    return both.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in VALUES])


def lookup_history(lookup: DataFrame, loads: DataFrame) -> DataFrame:
    """Every version of a lookup entry: ip, country, state, valid_from, valid_to.

    The lookup itself holds from the beginning (null ``valid_from``; the
    smallest state if its rows disagree). Each reload replaces the state from
    its ``loaded_at`` on, its last change winning. ``valid_to`` is exclusive,
    and null for the version in force.
    """
    keys = [lookup_field(c).alias(c) for c in (*KEY, "state")]
    first = lookup.select(*keys).groupBy(*KEY).agg(F.min("state").alias("state"))
    first = first.withColumn("valid_from", F.lit(None).cast("timestamp"))
    changes = loads.where(F.col("loaded_at").isNotNull()).select(*keys, "loaded_at", "change_id")
    last = F.max(F.struct("change_id", "state")).alias("last")
    later = changes.groupBy(*KEY, "loaded_at").agg(last).select(*KEY, "last.state", F.col("loaded_at").alias("valid_from"))
    order = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first())
    versions = first.unionByName(later).where(F.col("ip").isNotNull() & F.col("country").isNotNull())
    return versions.withColumn("valid_to", F.lead("valid_from").over(order))
