"""Traffic statistics: hourly and interval counts, profiles, quantiles, platoons, length bands."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.functions.timekeys import (
    MINUTE_MS,
    epoch_ms,
    floor_to,
    utc_date,
    utc_hour_of_day,
    utc_hour_start,
)
from loopwise.operators.ordered import order_bucket
from loopwise.schemas import PASSENGER_CAR

# Record time per bucket when per-station runs are traced in pieces.
TIME_BUCKET_MS = 10_000
# Rank error of the approximate quantiles: 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def class_mix_hourly(records: DataFrame) -> DataFrame:
    """Records per collector, UTC hour and class text."""
    return records.groupBy("collector", utc_hour_start("ts").alias("hour_start"), "swiss10Class").agg(
        F.count(F.lit(1)).alias("n")
    )


def active_collectors_hourly(records: DataFrame) -> DataFrame:
    """Per UTC hour: distinct collectors delivering and records arriving.

    Counted per (hour, collector) first, so the distinct count works on a table
    of one row per active station and hour.
    """
    per_station = records.groupBy(utc_hour_start("ts").alias("hour_start"), "collector").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_station.groupBy("hour_start").agg(
        F.count("collector").alias("collectors"), F.sum("_n").alias("records")
    )


def busiest_collectors(records: DataFrame, k: int = 10, code: str = PASSENGER_CAR) -> DataFrame:
    """The ``k`` collectors with the most records of class ``code``; ties by collector id."""
    counts = records.where(F.col("swiss10Class") == code).groupBy("collector").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("collector").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("collector").asc())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "collector", "n")


def class_minute_counts(records: DataFrame) -> DataFrame:
    """Records per collector, class text and minute."""
    return records.groupBy(
        "collector", "swiss10Class", floor_to(epoch_ms("ts"), MINUTE_MS).alias("window_start_ms")
    ).agg(F.count(F.lit(1)).alias("n"))


def interval_flow(records: DataFrame, interval_ms: int = 300_000) -> DataFrame:
    """Per collector and interval: vehicles, hourly flow and mean headway and length."""
    per_hour = 3_600_000 // interval_ms
    return records.groupBy("collector", floor_to(epoch_ms("ts"), interval_ms).alias("interval_start_ms")).agg(
        F.count(F.lit(1)).alias("count_all"),
        (F.count(F.lit(1)) * F.lit(per_hour)).alias("flow_per_hour"),
        F.avg("headway").alias("avg_headway_ms"),
        F.avg("length").alias("avg_length_cm"),
    )


def hourly_headway_profile(records: DataFrame) -> DataFrame:
    """Per collector and UTC hour of day (pooled over days): records, mean headway, days seen."""
    return records.groupBy("collector", utc_hour_of_day("ts").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("headway").alias("avg_headway_ms"),
        F.count_distinct(utc_date("ts")).cast("int").alias("days"),
    )


def collector_daily_summary(records: DataFrame, code: str = PASSENGER_CAR) -> DataFrame:
    """Per collector and UTC day: records, passenger cars, first and last time, mean headway."""
    return records.groupBy("collector", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("swiss10Class") == code, 1)).alias("pw"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("headway").alias("avg_headway_ms"),
    )


def approx_quantiles(records: DataFrame, key: str, value: str, probs: list[float], names: list[str],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per key: record count and approximate quantiles of ``value`` (values that occur
    in the data, rank error at most 1/accuracy), from a mergeable sketch."""
    q = F.percentile_approx(value, probs, accuracy)
    out = records.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def platoons(records: DataFrame, max_spacing_ms: int = 2_000, min_size: int = 3,
             bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Runs of vehicles passing a collector at most ``max_spacing_ms`` apart.

    A run starts at a record more than ``max_spacing_ms`` after the previous
    record of its collector.  One window pass over (collector, time bucket)
    finds, for every record, the previous record in its bucket and the latest
    run start so far in the bucket; a per-bucket summary (one row per collector
    and bucket) decides whether each bucket's first record starts a run and
    carries the latest earlier start forward.  Runs are then counted by
    grouping on (collector, run start).  A busy station is spread over its
    buckets, and the records are sorted once.
    """
    gap = F.lit(max_spacing_ms)
    x = records.select("collector", epoch_ms("ts").alias("t_ms")).withColumn(
        "_b", order_bucket(F.col("t_ms"), bucket_ms))
    w = Window.partitionBy("collector", "_b").orderBy("t_ms")
    x = x.withColumn("_prev", F.lag("t_ms").over(w))
    x = x.withColumn("_start", F.when(F.col("_prev").isNotNull() & (F.col("t_ms") - F.col("_prev") > gap),
                                      F.col("t_ms")))
    x = x.withColumn("_latest", F.max("_start").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    per_bucket = x.groupBy("collector", "_b").agg(
        F.min("t_ms").alias("_first"), F.max("t_ms").alias("_last"), F.max("_start").alias("_inner"))
    by_bucket = Window.partitionBy("collector").orderBy("_b")
    prev_last = F.lag("_last").over(by_bucket)
    per_bucket = per_bucket.withColumn(
        "_first_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap), F.col("_first")))
    per_bucket = per_bucket.withColumn(
        "_before", F.max(F.greatest("_inner", "_first_start")).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)))
    joined = x.join(per_bucket.select("collector", "_b", "_first_start", "_before"), ["collector", "_b"])
    runs = joined.withColumn("run_start_ms", F.greatest("_latest", "_first_start", "_before"))
    sized = runs.groupBy("collector", "run_start_ms").agg(
        F.count(F.lit(1)).alias("vehicles"), F.max("t_ms").alias("run_end_ms"))
    return sized.where(F.col("vehicles") >= min_size).select(
        "collector",
        F.timestamp_millis("run_start_ms").alias("platoon_start"),
        F.timestamp_millis("run_end_ms").alias("platoon_end"),
        "vehicles",
    )


# Lengths up to this many cm keep their own bin; longer ones share bins this much wide.
SINGLE_BINS = 500
BIN_WIDTH = 0.002


def _optimal_bands(values: np.ndarray, counts: np.ndarray, sums: np.ndarray, sq: np.ndarray, k: int) -> list[tuple]:
    """Exact k-segmentation of sorted weighted bins minimising within-band squared deviation."""
    m = len(values)
    k = min(k, m)
    cw = np.concatenate([[0.0], np.cumsum(counts)])
    cs = np.concatenate([[0.0], np.cumsum(sums)])
    cq = np.concatenate([[0.0], np.cumsum(sq)])

    def cost(i: np.ndarray, j: int) -> np.ndarray:
        # bins i..j-1 (i is an array of starts)
        w = cw[j] - cw[i]
        s = cs[j] - cs[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            c = (cq[j] - cq[i]) - np.where(w > 0, s * s / w, 0.0)
        return c

    inf = np.inf
    dp = np.full((k + 1, m + 1), inf)
    arg = np.zeros((k + 1, m + 1), dtype=np.int64)
    dp[0, 0] = 0.0
    for g in range(1, k + 1):
        for j in range(g, m + 1):
            i = np.arange(g - 1, j)
            c = dp[g - 1, i] + cost(i, j)
            best = int(np.argmin(c))
            dp[g, j] = c[best]
            arg[g, j] = i[best]
    bands = []
    j = m
    for g in range(k, 0, -1):
        i = int(arg[g, j])
        w = cw[j] - cw[i]
        bands.append((float((cs[j] - cs[i]) / w), int(round(w)), float(values[i]), float(values[j - 1])))
        j = i
    return sorted(bands)


def length_bands(spark: SparkSession, records: DataFrame, k: int = 4, value: str = "length") -> DataFrame:
    """Split positive lengths into ``k`` contiguous bands with minimal within-band squared deviation.

    Spark reduces the values to a histogram in one pass: single values up to
    ``SINGLE_BINS``, then bins ``BIN_WIDTH`` wide relative to their value.  Any
    32-bit range fits in about 8,000 bins, on which the exact 1-D optimisation
    runs.  Output: band (1..k by increasing center), center (band mean), n.
    """
    v = F.col("v")
    relative = SINGLE_BINS + F.floor(F.ln(v / SINGLE_BINS) / float(np.log1p(BIN_WIDTH)))
    vals = records.where(F.col(value) > 0).select(F.col(value).cast("double").alias("v"))
    hist = vals.groupBy(F.when(v <= SINGLE_BINS, F.floor(v)).otherwise(relative).alias("b")).agg(
        F.count(F.lit(1)).alias("w"), F.sum("v").alias("s"), F.sum(v * v).alias("q"), F.min("v").alias("lo"),
    ).orderBy("lo").toPandas()
    if hist.empty:
        return spark.createDataFrame([], "band int, center double, n bigint")
    bands = _optimal_bands(hist["lo"].to_numpy(), hist["w"].to_numpy(float), hist["s"].to_numpy(float),
                           hist["q"].to_numpy(float), k)
    rows = [(i + 1, center, n) for i, (center, n, _, _) in enumerate(bands)]
    return spark.createDataFrame(rows, "band int, center double, n bigint")
