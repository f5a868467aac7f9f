"""Running maximum in message order, for finding rows that arrive late.

A row is late when its event time is earlier than the greatest event time
of all rows with a smaller id, minus a delay. A running maximum over a
global order is a prefix scan; doing it with one unpartitioned window
would pull every row into one task. Instead ids are cut into fixed-width
id ranges (ids are unique, so a range of width W holds at most W rows):

1. the maximum event time of each range (a grouped aggregate; one row per
   range),
2. the prefix maximum over earlier ranges (a window over that small table),
3. within each range, a window ordered by id gives the running maximum of
   earlier rows in the range.

The range table is joined back by range number; its size is the number of
ranges, which is bounded by ``max_ranges``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 1 << 20
MAX_RANGES = 1 << 18


def running_max_before(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str = "prior_max",
    carry=None,
    rows_per_range: int = ROWS_PER_RANGE,
    max_ranges: int = MAX_RANGES,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Add the greatest ``value_col`` among rows with a smaller ``order_col``.

    ``order_col`` must be a unique integer, or unique among rows that agree in
    the columns ``by``; then only those rows are compared. So offsets of a
    topic, which repeat across partitions, are ordered within each partition.
    ``carry`` is a value, a column or None that counts as coming before every
    row, such as the maximum of earlier stream batches. Rows without a value still get the maximum before them.
    """
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).collect()[0]
    if bounds.lo is None:
        return df.withColumn(out_col, F.lit(carry).cast(df.schema[value_col].dataType))
    span = bounds.hi - bounds.lo + 1
    width = max(rows_per_range, math.ceil(span / max_ranges))
    ranged = df.withColumn("_range", F.floor((F.col(order_col) - F.lit(bounds.lo)) / F.lit(width)).cast("long"))

    per_range = ranged.groupBy(*by, "_range").agg(F.max(value_col).alias("_range_max"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_range.select(*by, "_range", F.max("_range_max").over(earlier).alias("_before_range"))

    within = Window.partitionBy(*by, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.withColumn("_in_range", F.max(value_col).over(within)).join(prefix, [*by, "_range"], "left")
    candidates = [F.col("_before_range"), F.col("_in_range")]
    if carry is not None:
        candidates.append(F.lit(carry).cast(df.schema[value_col].dataType))
    return out.withColumn(out_col, F.greatest(*candidates)).drop("_range", "_in_range", "_before_range")


def late_rows(
    df: DataFrame, order_col: str, time_col: str, delay_seconds: int, carry=None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Rows whose time is more than ``delay_seconds`` behind the maximum so
    far, with that lag in whole seconds; ``by`` as in ``running_max_before``."""
    timed = df.where(F.col(time_col).isNotNull()).select(*by, order_col, time_col)
    with_max = running_max_before(timed, order_col, time_col, "_high", carry, by=by)
    lag = F.unix_seconds(F.col("_high")) - F.unix_seconds(F.col(time_col))
    return with_max.where(lag > delay_seconds).select(
        *by, order_col, time_col, lag.cast("bigint").alias("lag_seconds")
    )
