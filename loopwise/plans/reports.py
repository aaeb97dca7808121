"""Monitoring reports over the detection log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.timekeys import epoch_ms, utc_date, utc_hour_start
from loopwise.operators import windows
from loopwise.plans.records import log, passenger_cars, retry_dedup
from loopwise.schemas import HEAVY_CLASSES

# km/h per (cm / ms): 1 cm/ms = 10 m/s = 36 km/h.
KMH_PER_CM_PER_MS = 36.0


def late_share_by_collector(spark: SparkSession, root: str) -> DataFrame:
    """Per collector: passenger-car records, those the minute count drops as late, and
    their share -- the figure to watch when choosing the grace period."""
    split = windows.grace_split(passenger_cars(spark, root))
    return split.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("is_late"), 1)).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("n"))


def speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per collector and UTC hour: vehicles with a usable speed estimate, their mean
    and approximate 85th-percentile speed (V85) in km/h.

    The estimate is length over the time the vehicle covers the loop (headway
    minus gap); records where that time is not positive are left out.
    """
    occupied = F.col("headway") - F.col("gap")
    speed = F.col("length") / occupied * F.lit(KMH_PER_CM_PER_MS)
    usable = log(spark, root).where((occupied > 0) & (F.col("length") > 0)).withColumn("speed_kmh", speed)
    return usable.groupBy("collector", utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.percentile_approx("speed_kmh", 0.85, 10_000).alias("v85_kmh"),
    )


def station_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collector: average daily traffic, busiest hour (the earliest on a tie) and share of heavy vehicles."""
    hours = retry_dedup(spark, root).groupBy("collector", utc_hour_start("ts").alias("hour")).agg(
        F.count("*").alias("n"), F.count_if(F.col("swiss10Class").isin(HEAVY_CLASSES)).alias("heavy"))
    busiest = F.max(F.struct("n", (-epoch_ms("hour")).alias("minus_hour"), "hour"))
    totals = hours.groupBy("collector").agg(
        F.sum("n").alias("vehicles"), F.count_distinct(utc_date("hour")).cast("int").alias("days"),
        busiest.alias("peak"), F.sum("heavy").alias("heavy"))
    return totals.select(
        "collector", "vehicles", "days", (F.col("vehicles") / F.col("days")).alias("avg_daily"),
        F.col("peak.hour").alias("peak_hour_start"), F.col("peak.n").alias("peak_hour_vehicles"),
        (F.col("heavy") / F.col("vehicles")).alias("heavy_share"))
