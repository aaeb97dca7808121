"""Feed and record quality reports: rejects, liveness, outages, gaps, mismatches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.functions.timekeys import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms, floor_to, utc_date, utc_hour_start
from loopwise.operators.ingest import (
    accepted_lines,
    distinct_positions,
    line_flags,
    reject_audit,
    with_feed_checks,
)
from loopwise.operators.ordered import order_bucket, previous_value
from loopwise.schemas import FEED_POSITION, PASSENGER_CAR, RECORD_POSITION

# Milliseconds of feed time per bucket when consecutive times are compared in pieces.
FEED_TIME_BUCKET_MS = 60_000
# Sequence numbers per bucket when consecutive numbers are compared in pieces.
SEQNUM_BUCKET = 1 << 14
# Offsets per bucket when records are matched with the files that delivered them.
DELIVERY_BUCKET = 1 << 16


def accepted_detections(spark: SparkSession, lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Accepted detection lines, one per log position, with the envelope and the
    requested parsed fields."""
    cols = ["log_partition", "seq", "collector", "ts"] + (extra or [])
    return distinct_positions(accepted_lines(spark, lines).select(*cols), FEED_POSITION)


def reject_counts(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Rejected feed positions per collector and first failing reason."""
    return reject_audit(spark, lines).groupBy("collector", "reason").agg(F.count(F.lit(1)).alias("n"))


def heartbeat_liveness(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per collector and UTC hour: all lines, heartbeats and accepted detections,
    counted over distinct log positions."""
    flags = distinct_positions(line_flags(spark, lines), FEED_POSITION)
    return flags.groupBy("collector", utc_hour_start("ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_heartbeat"), 1)).alias("heartbeats"),
        F.count(F.when(F.col("is_detection"), 1)).alias("detections"),
    )


def feed_outages(lines: DataFrame, threshold_s: float = 300.0, bucket_ms: int = FEED_TIME_BUCKET_MS) -> DataFrame:
    """Silences longer than ``threshold_s`` between consecutive feed lines of a collector.

    Every row counts (null, heartbeat or invalid lines too); repeated rows and
    equal times change nothing.  Times before the first and after the last line
    are not outages.  The per-bucket summary has one row per collector and
    minute of data, so its window per collector is small.
    """
    t = lines.select("collector", epoch_ms("ts").alias("t_ms"))
    threshold_ms = threshold_s * 1000.0
    if threshold_ms >= bucket_ms:
        # No gap inside a bucket can exceed the threshold, so outages lie between
        # consecutive non-empty buckets: each bucket's first time against the
        # previous bucket's last.  Rows reduce map-side to one per (collector, bucket).
        per_bucket = t.groupBy("collector", order_bucket(F.col("t_ms"), bucket_ms).alias("_b")).agg(
            F.min("t_ms").alias("t_ms"), F.max("t_ms").alias("_last"))
        prev = per_bucket.withColumn(
            "prev_ms", F.lag("_last").over(Window.partitionBy("collector").orderBy("_b")))
    else:
        prev = previous_value(t, ["collector"], "t_ms", order_bucket(F.col("t_ms"), bucket_ms), "prev_ms")
    gaps = prev.where(F.col("prev_ms").isNotNull() & (F.col("t_ms") - F.col("prev_ms") > F.lit(threshold_ms)))
    return gaps.select(
        "collector",
        F.timestamp_millis("prev_ms").alias("outage_start"),
        F.timestamp_millis("t_ms").alias("outage_end"),
        ((F.col("t_ms") - F.col("prev_ms")) / F.lit(1000.0)).alias("seconds"),
    )


def seqnum_gaps(spark: SparkSession, lines: DataFrame, bucket: int = SEQNUM_BUCKET) -> DataFrame:
    """Missing detection sequence numbers per collector, from accepted detections."""
    seen = accepted_lines(spark, lines).where(F.col("seqnum").isNotNull()).select("collector", "seqnum")
    # A set holds at most ``bucket`` numbers, however many lines repeat them.
    numbers = seen.groupBy(
        "collector", order_bucket(F.col("seqnum").cast("bigint") + F.lit(2 ** 31), bucket).alias("bucket"),
    ).agg(F.array_sort(F.collect_set("seqnum")).alias("numbers"))

    def step(after: Column, following: Column) -> Column:
        return F.struct(after.alias("after_seqnum"), following.alias("next_seqnum"),
                        (following.cast("bigint") - after - 1).alias("missing"))

    steps = F.zip_with("numbers", F.slice("numbers", 2, F.size("numbers")), step)
    inside = numbers.select("collector", "bucket", F.element_at("numbers", 1).alias("first"),
                            F.element_at("numbers", -1).alias("last"),
                            F.filter(steps, lambda s: s["missing"] > 0).alias("gaps"))
    before = F.lag("last").over(Window.partitionBy("collector").orderBy("bucket"))
    gaps = inside.withColumn("gap", step(before, F.col("first"))).select(
        "collector", F.inline(F.concat(F.array("gap"), "gaps")))
    return gaps.where("missing > 0")


def uid_mismatch(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Accepted detections whose payload station id differs from the configured collector."""
    acc = accepted_detections(spark, lines, ["uid_id"])
    return acc.where(F.col("uid_id").isNotNull() & (F.col("uid_id") != F.col("collector"))).select(
        "log_partition", "seq", "collector", "uid_id"
    )


def status_flag_share(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per collector: detections, those with a status flag (non-null, non-zero) and their share."""
    acc = accepted_detections(spark, lines, ["status"])
    return acc.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 0), 1)).alias("flagged"),
    ).withColumn("share", F.col("flagged") / F.col("n"))


def clock_skew_stats(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Per collector, ingestion time minus the payload's receive time (ms)."""
    acc = accepted_detections(spark, lines, ["rcvTime"])
    rcv = F.when(F.col("rcvTime").rlike(r"^-?[0-9]+$"), F.col("rcvTime").try_cast("bigint"))
    lagged = acc.select("collector", (epoch_ms("ts") - rcv).alias("lag_ms")).where(F.col("lag_ms").isNotNull())
    return lagged.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("lag_ms").alias("min_lag_ms"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"),
    )


def direction_split(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Accepted detections per collector and direction text (absent and null together)."""
    acc = accepted_detections(spark, lines, ["direction"])
    return acc.groupBy("collector", "direction").agg(F.count(F.lit(1)).alias("n"))


def implausible_detections(records: DataFrame) -> DataFrame:
    """Records whose measures cannot be physically right, with the first reason."""
    reason = (
        F.when(F.col("headway") < 0, F.lit("negative_headway"))
        .when(F.col("gap") < 0, F.lit("negative_gap"))
        .when(F.col("length") <= 0, F.lit("nonpositive_length"))
        .when(F.col("gap") > F.col("headway"), F.lit("gap_exceeds_headway"))
    )
    flagged = records.select(
        "log_partition", "record_offset", "collector", "headway", "gap", "length", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
    return flagged.dropDuplicates(["log_partition", "record_offset"])


def minute_series(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Passenger cars per collector for every minute from its first to its last line.

    ``n`` is 0 where lines arrived without a passenger car, and null where none
    arrived, as the station was then not connected.  Lines are counted before
    the gaps are filled, so a busy station costs one row per minute.
    """
    checked, _ = with_feed_checks(spark, lines.where(F.col("ts").isNotNull()))
    is_car = F.col("reason").isNull() & (F.col("swiss10Class") == PASSENGER_CAR)
    seen = distinct_positions(checked.select(
        "log_partition", "seq", "collector", floor_to(epoch_ms("ts"), MINUTE_MS).alias("minute"), is_car.alias("is_car")))
    counts = seen.groupBy("collector", "minute").agg(F.count_if("is_car").alias("n"))
    following = F.lead("minute").over(Window.partitionBy("collector").orderBy("minute"))
    last_missing = F.coalesce(following - MINUTE_MS, "minute")
    filled = counts.withColumn("last_missing", last_missing).select(
        "collector", "minute", "n",
        F.explode(F.sequence("minute", "last_missing", F.lit(MINUTE_MS).cast("bigint"))).alias("minute_start_ms"))
    return filled.select("collector", "minute_start_ms", F.when(F.col("minute") == F.col("minute_start_ms"), F.col("n")).alias("n"))


def change_from_day_before(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Accepted detections per collector and UTC day against the day before, over the
    hours in which the collector delivered any line on both days.

    Hours are counted once and then stand on both sides: for their own day, and
    as the day before of the next.  A day without such an hour gives no row.
    """
    hours = heartbeat_liveness(spark, lines)
    nothing = F.lit(None).cast("bigint")
    next_day = F.timestamp_millis(epoch_ms("hour_start") + F.lit(DAY_MS))
    sides = hours.select("collector", F.inline(F.array(
        F.struct(F.col("hour_start").alias("hour"), F.col("detections").alias("now"), nothing.alias("before")),
        F.struct(next_day.alias("hour"), nothing.alias("now"), F.col("detections").alias("before")))))
    pairs = sides.groupBy("collector", "hour").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    days = pairs.where("now IS NOT NULL AND before IS NOT NULL").groupBy("collector", utc_date("hour").alias("day")).agg(
        F.count(F.lit(1)).cast("int").alias("comparable_hours"),
        F.sum("now").alias("vehicles"), F.sum("before").alias("vehicles_before"))
    return days.withColumn("change", F.try_divide("vehicles", "vehicles_before") - 1)


def hourly_completeness(records: DataFrame, deliveries: DataFrame, delays: Sequence[int]) -> DataFrame:
    """Share of each UTC hour's records that had arrived ``delays`` minutes after its end.

    ``deliveries`` are the files that brought the records, as offset ranges with
    an arrival time; a record arrives with the earliest file that holds it.
    Ranges are cut at bucket borders and equal pieces merged first, so records
    meet only the files of their own bucket, and a long log partition is shared
    out over many tasks.
    """
    low = F.col("bucket") * DELIVERY_BUCKET
    pieces = deliveries.where("first_offset <= last_offset").select("*", F.explode(F.sequence(
        order_bucket(F.col("first_offset"), DELIVERY_BUCKET), order_bucket(F.col("last_offset"), DELIVERY_BUCKET))).alias("bucket"))
    pieces = pieces.groupBy(
        F.col("log_partition").alias("of_partition"), F.col("bucket").alias("of_bucket"),
        F.greatest("first_offset", low).alias("low"), F.least("last_offset", low + DELIVERY_BUCKET - 1).alias("high"),
    ).agg(F.min("arrived_at").alias("arrived_at"))
    placed = records.select(*RECORD_POSITION, utc_hour_start("ts").alias("hour_start"))
    brought = placed.join(
        pieces, (F.col("log_partition") == F.col("of_partition"))
        & (order_bucket(F.col("record_offset"), DELIVERY_BUCKET) == F.col("of_bucket"))
        & F.col("record_offset").between(F.col("low"), F.col("high")), "left")
    arrivals = brought.groupBy(*RECORD_POSITION, "hour_start").agg(epoch_ms(F.min("arrived_at")).alias("arrived_ms"))
    waited = F.col("arrived_ms") - epoch_ms("hour_start") - HOUR_MS
    hours = arrivals.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.array(*[F.struct(F.lit(d).alias("delay_minutes"), F.count_if(waited <= d * MINUTE_MS).alias("arrived")) for d in delays])
        .alias("after"))
    return hours.select("hour_start", "records", F.inline("after")).select(
        "hour_start", "delay_minutes", "records", "arrived", (F.col("arrived") / F.col("records")).alias("share"))
