"""Jobs over the decoded detection log (``traffic_records``)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loopwise.functions.messages import count_message
from loopwise.operators import averages, dedup, quality, routing, stats, windows
from loopwise.schemas import PASSENGER_CAR, PASSENGER_CAR_TOPIC, RECORD_COLUMNS, RECORD_POSITION, TRAFFIC_RECORDS
from loopwise.session import new_run_dir
from loopwise.sinks import store
from loopwise.sources.tables import read_table


def records(spark: SparkSession, root: str) -> DataFrame:
    """The detection log as stored (copies included)."""
    return read_table(spark, root, "traffic_records")


def log(spark: SparkSession, root: str) -> DataFrame:
    """One row per log record, in the usual column order."""
    return dedup.log_records(records(spark, root)).select(*RECORD_COLUMNS)


def passenger_cars(spark: SparkSession, root: str) -> DataFrame:
    """Passenger-car log records, one per position."""
    return windows.passenger_cars(records(spark, root)).select(*RECORD_COLUMNS)


# Routing and topics ---------------------------------------------------------

def write_class_topics(routed: DataFrame, target: str, batch_id: int = 0) -> None:
    """Append routed records with one folder per topic, committed once per batch.

    Files in name order hold each log partition's records in offset order.
    """
    store.append_once(routing.in_topic_order(routed), target, batch_id, partition_by=[routing.TOPIC_FOLDER])


def class_dispatch(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every log record routed, unchanged, to the topic of its class; written per topic.

    A second run on the same ``target`` adds only records that are new.
    """
    target = target or new_run_dir(spark, "class_dispatch") + "/topics"
    source = records(spark, root)
    store.append_unseen(routing.route_by_class(source).select(*RECORD_COLUMNS, "topic"), target, RECORD_POSITION, span=source,
                        partition_by=[routing.TOPIC_FOLDER], arrange=routing.in_topic_order)
    return store.read_committed(spark, target).select(*RECORD_COLUMNS, "topic")


def route_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Each row tagged with the topic named after its class."""
    return routing.route_by_class(records(spark, root))


def log_scan(spark: SparkSession, root: str, topic: str = PASSENGER_CAR_TOPIC, topics: str | None = None) -> DataFrame:
    """One routed topic read back from the per-topic store ``topics`` (the scan is pruned to it).

    Without a store the log is routed to a new one first.
    """
    if topics is None:
        topics = new_run_dir(spark, "log_scan") + "/topics"
        write_class_topics(routing.class_dispatch(log(spark, root)), topics)
    return routing.log_scan(store.read_committed(spark, topics).drop("batch_id"), topic).select(*RECORD_COLUMNS)


def declared_stream(spark: SparkSession, root: str) -> DataFrame:
    """The passenger-car topic as the SQL view ``traffic_pw`` (collector, headway, gap, length)."""
    passenger_cars(spark, root).createOrReplaceTempView("traffic_pw_records")
    spark.sql(
        "CREATE OR REPLACE TEMP VIEW traffic_pw AS "
        "SELECT collector, headway, gap, length FROM traffic_pw_records"
    )
    return spark.table("traffic_pw")


def record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated by overlapping dumps removed."""
    return log(spark, root)


def retry_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Detections written twice by producer retries collapsed to their first copy."""
    return dedup.retry_dedup(records(spark, root)).select(*RECORD_COLUMNS)


def implausible_detections(spark: SparkSession, root: str) -> DataFrame:
    """Records with physically impossible measures and the first reason."""
    return quality.implausible_detections(records(spark, root))


# Counting -------------------------------------------------------------------

def minute_count_final(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    """Final passenger-car counts per collector and minute, from the passenger-car topic to the minute-count topic.

    ``topics`` is a folder that ``class_dispatch`` has filled; without one the log is routed first.
    """
    counts = new_run_dir(spark, "minute_count_final") + "/traffic-SWISS10_PW-minute-count"
    store.append_once(windows.minute_count_final(log_scan(spark, root, topics=topics)), counts, 0)
    return store.read_committed(spark, counts).drop("batch_id")


def minute_count_corrections(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Corrected messages for the minutes whose late records the published count left out.

    The minute-count topic under ``target`` (a new folder by default) gets the
    final count of every closed minute that it lacks and, where late records
    make a difference, the full count after it.  A second run on the same target
    publishes only what the log has changed since.  Returned is the latest
    correction of each minute, with the count published before it.
    """
    topic = (target or new_run_dir(spark, "minute_count_corrections")) + "/traffic-SWISS10_PW-minute-count"
    key = ["collector", "window_start_ms"]
    run = max(store.committed_ids(spark, topic), default=-1) + 1
    counts = windows.complete_counts(records(spark, root))
    if run:
        known = store.latest_rows(store.read_committed(spark, topic), key, [F.col("published_n").isNotNull()])
        counts = counts.join(known.select(*key, F.col("n").alias("known_n")), key, "left")
    else:
        counts = counts.withColumn("known_n", F.lit(None).cast("bigint"))
    published = F.coalesce("known_n", "in_time")
    messages = counts.select(*key, "window_end_ms", F.inline(F.filter(F.array(
        F.struct(F.col("in_time").alias("n"), F.lit(None).cast("bigint").alias("published_n"),
                 (F.col("known_n").isNull() & (F.col("in_time") > 0)).alias("is_new")),
        F.struct("n", published.alias("published_n"), (F.col("n") != published).alias("is_new")),
    ), lambda m: m["is_new"]))).drop("is_new")
    message = count_message(F.col("n"), F.col("window_start_ms"), F.col("window_end_ms"), F.col("collector"))
    store.write_batch(messages.withColumn("message", message), topic, run)
    corrections = store.read_committed(spark, topic).where(F.col("published_n").isNotNull())
    return store.latest_rows(corrections, key, []).select(*key, "published_n", "n", "message")


def tumbling_count(spark: SparkSession, root: str, size_ms: int = 60_000) -> DataFrame:
    """Passenger-car records per collector in epoch-aligned windows, none dropped."""
    return windows.tumbling_count(passenger_cars(spark, root), size_ms=size_ms)


def grace_filter(spark: SparkSession, root: str) -> DataFrame:
    """Passenger-car records that are not late for their minute window."""
    return windows.grace_filter(passenger_cars(spark, root))


def closed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute passenger-car counts of the windows closed by the end of the input."""
    pw = passenger_cars(spark, root)
    counts = windows.tumbling_count(pw)
    return windows.closed_windows(counts, windows.max_time_ms(pw))


def count_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute passenger-car counts rendered as counting-topic messages."""
    return windows.count_messages(windows.tumbling_count(passenger_cars(spark, root)))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Passenger-car records dropped as late, with the stream time and lateness."""
    split = windows.grace_split(passenger_cars(spark, root))
    late = split.where(F.col("is_late"))
    return late.select(
        "log_partition", "record_offset", "collector", "window_start_ms", "stream_time_ms",
        (F.col("stream_time_ms") - F.col("t_ms")).alias("lateness_ms"),
    )


def class_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per collector, class and minute."""
    return stats.class_minute_counts(log(spark, root))


def sliding_minute_count(spark: SparkSession, root: str) -> DataFrame:
    """Passenger cars per collector in one-minute windows sliding by ten seconds."""
    return windows.sliding_count(passenger_cars(spark, root))


def five_minute_flow(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle count, hourly flow and mean headway and length per five-minute interval."""
    return stats.interval_flow(log(spark, root), 300_000)


def hourly_completeness(spark: SparkSession, root: str, delays: Sequence[int] = (5, 15, 60, 240, 1440)) -> DataFrame:
    """How complete each hour's records are some minutes after its end."""
    return quality.hourly_completeness(records(spark, root), read_table(spark, root, "record_segments"), delays)


# Averages -------------------------------------------------------------------

def keyed_averages(spark: SparkSession, root: str) -> DataFrame:
    """All-time passenger-car means of headway, gap and length per collector."""
    return averages.keyed_averages(passenger_cars(spark, root))


def running_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-collector passenger-car means after each record."""
    return averages.running_averages(passenger_cars(spark, root))


def publish_averages_batch(cars: DataFrame, target: str, batch_id: int) -> None:
    """Publish the all-time means that a batch of new passenger-car records changes, as change rows in ``target``.

    A change row carries the sums and the count behind its means, so a batch
    reads its own records and the latest row of each collector, not earlier
    records.  Running a batch again replaces its rows.
    """
    spark = cars.sparkSession
    totals = [*[f"sum_{m}" for m in averages.MEASURES], "n"]
    new = cars.groupBy("collector").agg(
        *[F.sum(F.col(m).cast("double")).alias(f"sum_{m}") for m in averages.MEASURES], F.count("*").alias("n"))
    if any(done < batch_id for done in store.committed_ids(spark, target)):
        known = store.latest_rows(store.read_committed(spark, target, before=batch_id), ["collector"], [])
        new = new.join(known.select("collector", *[F.col(c).alias(f"known_{c}") for c in totals]), "collector", "left").select(
            "collector", *[(F.col(c) + F.coalesce(f"known_{c}", F.lit(0))).alias(c) for c in totals])
    store.write_batch(new.select(
        "collector", *[(F.col(f"sum_{m}") / F.col("n")).alias(f"average_{m}") for m in averages.MEASURES], *totals), target, batch_id)


def table_sink(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Averages published as a changelog in ``batches`` parts of the log, then folded back into a table."""
    target = new_run_dir(spark, "table_sink") + "/averages_changelog"
    pw = passenger_cars(spark, root)
    for b in range(batches):
        publish_averages_batch(pw.where(F.pmod("record_offset", F.lit(batches)) == b), target, b)
    return store.latest_rows(store.read_committed(spark, target), ["collector"], []).select(
        "collector", *[f"average_{m}" for m in averages.MEASURES])


# Statistics ------------------------------------------------------------------

def class_mix_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Records per collector, UTC hour and class."""
    return stats.class_mix_hourly(log(spark, root))


def busiest_collectors_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k collectors with the most passenger-car records."""
    return stats.busiest_collectors(log(spark, root), k, PASSENGER_CAR)


def active_collectors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Collectors delivering and records arriving per UTC hour."""
    return stats.active_collectors_hourly(log(spark, root))


def hourly_headway_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records and mean headway per collector and hour of day."""
    return stats.hourly_headway_profile(log(spark, root))


def collector_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily station report per collector and UTC day."""
    return stats.collector_daily_summary(log(spark, root))


def headway_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 15th, 50th and 85th percentile of passenger-car headway per collector."""
    return stats.approx_quantiles(passenger_cars(spark, root), "collector", "headway",
                                  [0.15, 0.5, 0.85], ["q15", "q50", "q85"])


def length_quantiles_by_class_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 85th percentile of length per class code."""
    return stats.approx_quantiles(log(spark, root), "swiss10Class", "length", [0.5, 0.85], ["q50", "q85"])


def platoons(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least three vehicles at most two seconds apart, per collector."""
    return stats.platoons(log(spark, root))


def length_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Four natural vehicle length bands."""
    return stats.length_bands(spark, log(spark, root), k)


# Appending and resuming -------------------------------------------------------

def append_records(spark: SparkSession, batch: DataFrame, target: str, batch_id: int) -> bool:
    """Append one batch of records to a topic table, exactly once.

    Copies inside the batch collapse to one row per position, and positions
    already in the table are left out, so overlapping dumps add nothing; a
    committed batch id is never written again, so a rerun after a stop adds
    nothing either.  Returns True when the batch was written.
    """
    if store.is_committed(spark, target, batch_id):
        return False
    store.write_batch(store.unseen_rows(batch.select(*RECORD_COLUMNS), target, RECORD_POSITION, batch_id), target, batch_id)
    return True


def log_append(spark: SparkSession, root: str, batches: int = 3) -> DataFrame:
    """Load the detection dump into an empty topic table in ``batches`` chunks of
    offsets, running one chunk a second time as after a stop; return the table."""
    target = new_run_dir(spark, "log_append") + "/traffic"
    recs = records(spark, root)
    chunk = F.pmod(F.col("record_offset"), F.lit(batches))
    for b in range(batches):
        append_records(spark, recs.where(chunk == b), target, b)
    append_records(spark, recs.where(chunk == batches - 1), target, batches - 1)
    return store.read_committed(spark, target).drop("batch_id").select(*RECORD_COLUMNS)


# Folders of a stored log: one per log partition and range of offsets.
PARTITION_FOLDER, RANGE_FOLDER = "partition_folder", "range_folder"
OFFSET_RANGE = 1 << 20
_STORED = T.StructType([*TRAFFIC_RECORDS, T.StructField("batch_id", T.LongType()),
                        T.StructField(PARTITION_FOLDER, T.IntegerType()), T.StructField(RANGE_FOLDER, T.LongType())])


def _in_offset_ranges(recs: DataFrame) -> DataFrame:
    """Records ready to be written by partition and range, in offset order."""
    order = [PARTITION_FOLDER, RANGE_FOLDER, "record_offset"]
    placed = recs.withColumns({PARTITION_FOLDER: F.col("log_partition"),
                               RANGE_FOLDER: F.floor(F.col("record_offset") / OFFSET_RANGE)})
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


def append_to_log(spark: SparkSession, root: str, log_folder: str) -> None:
    """Append the records that ``log_folder`` lacks, laid out by log partition and offset range."""
    source = records(spark, root)
    if source.isEmpty():
        return
    store.append_unseen(source.select(*RECORD_COLUMNS), log_folder, RECORD_POSITION, span=source,
                        partition_by=[PARTITION_FOLDER, RANGE_FOLDER], arrange=_in_offset_ranges)


def records_after(stored: DataFrame, saved: dict[int, int]) -> DataFrame:
    """Records of a stored log above the saved offset of their log partition (all records of partitions without one).

    Folders of offset ranges that lie below it are not read.
    """
    if not saved:
        return stored
    folder, place = F.col(PARTITION_FOLDER), F.col(RANGE_FOLDER)
    ranges = [(folder == p) & (place >= offset // OFFSET_RANGE) for p, offset in saved.items()]
    seen = [(F.col("log_partition") == p) & (F.col("record_offset") <= offset) for p, offset in saved.items()]
    return stored.where(reduce(or_, ranges, ~folder.isin(list(saved)))).where(~reduce(or_, seen))


def save_position(processed: DataFrame, folder: str, run_id: int) -> None:
    """Save, after processing, the greatest offset read per log partition."""
    pos = processed.groupBy("log_partition").agg(F.max("record_offset").alias("record_offset"))
    store.write_batch(pos, folder, run_id)


def saved_position(spark: SparkSession, folder: str) -> dict[int, int]:
    """The latest saved offset of each log partition; empty before the first run."""
    if not store.committed_ids(spark, folder):
        return {}
    latest = store.latest_rows(store.read_committed(spark, folder), ["log_partition"], [])
    return {row["log_partition"]: row["record_offset"] for row in latest.collect()}


def resume_scan(spark: SparkSession, root: str, consumer_folder: str | None = None, log_folder: str | None = None) -> DataFrame:
    """Records this consumer has not yet seen; its position is saved after the read.

    On the first run (no saved position) every record is returned; later runs
    with the same ``consumer_folder`` return only records above the saved offsets
    and skip the files below them.  ``log_folder`` is a log that ``append_to_log``
    fills; without one, the consumer keeps its own and first adds what is new.
    """
    consumer = consumer_folder or new_run_dir(spark, "resume_scan")
    if log_folder is None:
        log_folder = f"{consumer}/log"
        append_to_log(spark, root, log_folder)
    folder = f"{consumer}/position"
    run_id = max(store.committed_ids(spark, folder), default=-1) + 1
    target = f"{consumer}/output/run={run_id}"
    unseen = records_after(store.read_committed(spark, log_folder, _STORED), saved_position(spark, folder))
    unseen.select(*RECORD_COLUMNS).write.mode("overwrite").parquet(target)
    out = spark.read.parquet(target)
    save_position(out, folder, run_id)
    return out
