"""Running computations over an ordered log, without moving a whole group to one task.

A window ``partitionBy(key).orderBy(pos)`` sends every row of a key to a single
task, and one log partition or one busy station can hold a large share of all
rows.  These helpers split each key into buckets of the order column, compute
the running value inside each bucket with a bounded window, and carry the
value of all earlier buckets in from a per-bucket summary.  The summary has one
row per (key, bucket), so its own window is small; it is joined back on the
same (key, bucket) columns the in-bucket window is already partitioned by.

Key columns must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_ord_bucket"


def order_bucket(order: Column, width: int) -> Column:
    """Bucket number of a non-negative integral order value."""
    return F.floor(order / F.lit(width)).cast("bigint")


def running_max(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    value: str,
    out: str,
    include_current: bool,
    ties_included: bool = False,
    copy_flag: str | None = None,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over earlier rows of the same key in ``order``
    (and the current row when ``include_current``).

    ``bucket`` must be non-decreasing along ``order`` within a key.  With
    ``ties_included`` the frame is a range frame on the single order column,
    so rows equal in order see each other.  With ``copy_flag``, a boolean
    column of that name marks rows whose order value equals the previous
    row's (copies of one position), computed in the same window pass.
    """
    x = df.withColumn(_B, bucket)
    summary = x.groupBy(*keys, _B).agg(F.max(value).alias("_ord_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, _B, F.max("_ord_bmax").over(earlier).alias("_ord_before"))
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    if ties_included:
        frame = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    x = x.withColumn("_ord_in", F.max(value).over(frame))
    if copy_flag:
        x = x.withColumn(copy_flag, F.coalesce(F.lag(order[0]).over(w) == F.col(order[0]), F.lit(False)))
    x = x.join(prefix, on=[*keys, _B], how="inner")
    return x.withColumn(out, F.greatest("_ord_before", "_ord_in")).drop(_B, "_ord_before", "_ord_in")


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    values: list[str],
    out_prefix: str = "cum_",
    count_col: str = "cum_n",
) -> DataFrame:
    """Add inclusive running sums (as DOUBLE, so they cannot overflow) of ``values``
    and a running row count, per key in ``order``."""
    x = df.withColumn(_B, bucket)
    summary = x.groupBy(*keys, _B).agg(
        *[F.sum(F.col(v).cast("double")).alias(f"_ord_s_{v}") for v in values],
        F.count(F.lit(1)).alias("_ord_s_n"),
    )
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *keys, _B,
        *[F.coalesce(F.sum(f"_ord_s_{v}").over(earlier), F.lit(0.0)).alias(f"_ord_p_{v}") for v in values],
        F.coalesce(F.sum("_ord_s_n").over(earlier), F.lit(0)).alias("_ord_p_n"),
    )
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        x = x.withColumn(f"_ord_i_{v}", F.sum(F.col(v).cast("double")).over(w))
    x = x.withColumn("_ord_i_n", F.count(F.lit(1)).over(w))
    x = x.join(prefix, on=[*keys, _B], how="inner")
    for v in values:
        x = x.withColumn(f"{out_prefix}{v}", F.col(f"_ord_p_{v}") + F.col(f"_ord_i_{v}"))
    x = x.withColumn(count_col, F.col("_ord_p_n") + F.col("_ord_i_n"))
    drop = [_B, "_ord_p_n", "_ord_i_n"] + [f"_ord_p_{v}" for v in values] + [f"_ord_i_{v}" for v in values]
    return x.drop(*drop)


def previous_value(df: DataFrame, keys: list[str], order: str, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the value of ``order`` on the previous row of the same key when
    rows are sorted by ``order`` (equal values are adjacent; null for the first row)."""
    x = df.withColumn(_B, bucket)
    summary = x.groupBy(*keys, _B).agg(F.max(order).alias("_ord_bmax"))
    by_bucket = Window.partitionBy(*keys).orderBy(_B)
    prefix = summary.select(*keys, _B, F.lag("_ord_bmax").over(by_bucket).alias("_ord_prev_bucket"))
    x = x.withColumn("_ord_lag", F.lag(order).over(Window.partitionBy(*keys, _B).orderBy(order)))
    x = x.join(prefix, on=[*keys, _B], how="inner")
    return x.withColumn(out, F.coalesce("_ord_lag", "_ord_prev_bucket")).drop(_B, "_ord_lag", "_ord_prev_bucket")
