"""Restartable streaming jobs over log segments.

Each takes a landing folder of Parquet segments or any streaming DataFrame with
the same columns.  It processes what is there and stops, or with ``every`` (such
as "10 seconds") keeps running.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loopwise.functions.feedjson import REJECT_REASONS, with_feed_parse
from loopwise.functions.messages import count_message
from loopwise.operators import windows
from loopwise.operators.averages import MEASURES, keyed_averages
from loopwise.operators.dedup import log_records
from loopwise.operators.ingest import drop_heartbeats, identified_lines
from loopwise.schemas import (
    DETECTION_COLUMNS,
    FEED_LINES,
    FEED_POSITION,
    PASSENGER_CAR,
    RECORD_COLUMNS,
    RECORD_POSITION,
    TRAFFIC_RECORDS,
)
from loopwise.sinks import store
from loopwise.streaming.state import BatchState


# A log position or line that arrives again within this time adds nothing.
REMEMBER = "7 days"
_EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def segment_stream(spark: SparkSession, source: str | DataFrame, schema, max_files: int | None) -> DataFrame:
    """A streaming DataFrame as it is, or the Parquet segments arriving in a folder."""
    if isinstance(source, DataFrame):
        return source
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def started(writer: DataStreamWriter, every: str | None, path: str | None = None) -> StreamingQuery:
    """Process what is available now and stop, or go on with a batch ``every`` interval until stopped."""
    query = writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start(path)
    if not every:
        query.awaitTermination()
    return query


def _run(stream: DataFrame, handler, checkpoint: str, name: str, every: str | None, mode: str = "append") -> StreamingQuery:
    return started(stream.writeStream.queryName(name).outputMode(mode).foreachBatch(handler)
                   .option("checkpointLocation", checkpoint), every)


def seen_once(stream: DataFrame, key: list[str], remember: str = REMEMBER) -> DataFrame:
    """Rows whose ``key`` has not arrived before; Spark forgets a key ``remember`` after its first arrival.

    The watermark is on the time of arrival, so no row is ever late.
    """
    arrived = stream.withColumn("_arrived_at", F.current_timestamp()).withWatermark("_arrived_at", remember)
    return arrived.dropDuplicatesWithinWatermark(key).drop("_arrived_at")


# Feed ingest --------------------------------------------------------------------

def feed_ingest_stream(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = 1, every: str | None = None) -> StreamingQuery:
    """Ingest feed segments arriving in ``source`` into the detection table ``target``.

    Heartbeats and invalid lines are dropped as in the batch ingest; each log
    position is written once, across batches, replays and restarts.
    """
    lines = segment_stream(spark, source, FEED_LINES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(spark, target, batch_id):
            return
        # Parsed per micro-batch, where a batch of few large files is spread
        # over all cores before the CPU-heavy parse.
        accepted = with_feed_parse(spark, batch).where(F.col("reason").isNull()).select(*DETECTION_COLUMNS)
        store.write_batch(store.unseen_rows(accepted, target, FEED_POSITION, batch_id, span=batch), target, batch_id)

    return _run(lines, handle, checkpoint, "feed_ingest", every)


def text_capture_stream(spark: SparkSession, folder: str, target: str, checkpoint: str, remember: str = "24 hours",
                        max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Ingest text captures as they are delivered to ``folder`` (``collector=<id>/`` of NDJSON files).

    Equal lines of a collector are one detection, however often and in whatever
    files they are delivered.  Spark's state holds a digest of each line for
    ``remember`` after its first arrival, until the next lines arrive; a copy
    that comes later may count again.  ``target_rejects`` gets the number of invalid lines of each batch by reason.
    """
    reader = spark.readStream.schema("value string, collector string").option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder).select("collector", F.col("value").alias("line"))
    # Only digests and typed fields reach the state, not the lines.
    found = seen_once(identified_lines(with_feed_parse(spark, drop_heartbeats(lines))), ["collector", "line_digest"], remember)
    reasons = [r for r in REJECT_REASONS if r not in ("null", "heartbeat")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Counted on the way to the table, so that the batch runs once.
        rejects = Observation()
        seen = batch.observe(rejects, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
        store.write_batch(
            seen.where(F.col("reason").isNull()).drop("reason", "line_digest"), target, batch_id,
            before_commit=lambda: store.write_batch(
                spark.createDataFrame(list(rejects.get.items()), "reason string, n bigint"), f"{target}_rejects", batch_id))

    # A batch without lines would only go through the whole state to forget old digests, which the next one does too.
    usual = spark.conf.get(_EMPTY_BATCHES)
    spark.conf.set(_EMPTY_BATCHES, "false")
    try:
        return _run(found, handle, checkpoint, "text_captures", every)
    finally:
        spark.conf.set(_EMPTY_BATCHES, usual)


# Minute counts ---------------------------------------------------------------

# One state table per minute-count stream: a row per log partition (its clock and
# highest offset seen) and a row per open window (its count so far).
STATE_SCHEMA = ("kind string, log_partition int, stream_time_ms bigint, max_offset bigint, "
                "collector string, window_start_ms bigint, n bigint")


def minute_count_stream(spark: SparkSession, source: str | DataFrame, folder: str, checkpoint: str,
                        max_files_per_trigger: int | None = 1, grace_ms: int = windows.GRACE_MS,
                        size_ms: int = windows.MINUTE_MS, log_partitions: Sequence[int] = (),
                        every: str | None = None) -> StreamingQuery:
    """Publish final passenger-car minute counts from detection segments arriving in ``source``.

    Segments must arrive in offset order within each log partition.  Per batch:
    positions at or below a partition's saved offset are copies and are
    skipped; each record's stream time is the greater of its partition's saved
    clock and the running maximum of earlier records in the batch; late
    records are dropped; counts merge into the open windows.  A window is
    published once every log partition's clock has passed its end plus grace
    (no partition can still count a record into it), to ``folder/messages``,
    and leaves the state.  ``log_partitions`` lists the partitions of the log:
    while one of them has sent nothing, its windows stay open.  Without the
    list only partitions already seen count.
    """
    state = BatchState(spark, f"{folder}/state", STATE_SCHEMA)
    out = f"{folder}/messages"
    stream = segment_stream(spark, source, TRAFFIC_RECORDS, max_files_per_trigger)
    pw = stream.where(F.col("swiss10Class") == PASSENGER_CAR)

    def handle(batch: DataFrame, batch_id: int) -> None:
        saved = state.load(batch_id).persist()
        clocks = saved.where(F.col("kind") == "clock").select("log_partition", "stream_time_ms", "max_offset")
        open_now = saved.where(F.col("kind") == "open").select("collector", "window_start_ms", "n")
        fresh = log_records(batch).join(F.broadcast(clocks), "log_partition", "left")
        fresh = fresh.where(F.col("max_offset").isNull() | (F.col("record_offset") > F.col("max_offset")))
        fresh = fresh.select(*RECORD_COLUMNS, F.col("stream_time_ms").alias("saved_clock"))
        timed = windows.with_stream_time(windows.with_window(fresh, size_ms=size_ms))
        timed = timed.withColumn("stream_time_ms", F.greatest("stream_time_ms", "saved_clock"))
        timed = timed.withColumn("is_late", windows.is_late(grace_ms)).persist()
        counts = timed.where(~F.col("is_late")).groupBy("collector", "window_start_ms").agg(
            F.count(F.lit(1)).alias("n"))
        merged = open_now.unionByName(counts).groupBy("collector", "window_start_ms").agg(F.sum("n").alias("n"))
        # One row per log partition: small enough to bring to the driver.
        new_clocks = (
            clocks.unionByName(timed.groupBy("log_partition").agg(
                F.max("t_ms").alias("stream_time_ms"), F.max("record_offset").alias("max_offset")))
            .groupBy("log_partition").agg(F.max("stream_time_ms").alias("stream_time_ms"),
                                          F.max("max_offset").alias("max_offset"))
        ).collect()
        known = [r["stream_time_ms"] for r in new_clocks if r["stream_time_ms"] is not None]
        if known and set(log_partitions) <= {r["log_partition"] for r in new_clocks if r["stream_time_ms"] is not None}:
            closes = F.col("window_start_ms") + F.lit(size_ms + grace_ms) <= F.lit(min(known))
            closed, still_open = merged.where(closes), merged.where(~closes)
        else:
            closed, still_open = merged.limit(0), merged
        store.write_batch(_messages(closed, size_ms), out, batch_id)
        clock_rows = spark.createDataFrame(
            [("clock", r["log_partition"], r["stream_time_ms"], r["max_offset"], None, None, None)
             for r in new_clocks], STATE_SCHEMA)
        state.save(clock_rows.unionByName(still_open.select(
            F.lit("open").alias("kind"), F.lit(None).cast("int").alias("log_partition"),
            F.lit(None).cast("bigint").alias("stream_time_ms"), F.lit(None).cast("bigint").alias("max_offset"),
            "collector", "window_start_ms", "n")), batch_id)
        timed.unpersist()
        saved.unpersist()

    return _run(pw, handle, checkpoint, "minute_count", every)


def minute_count_watermark_stream(spark: SparkSession, source: str | DataFrame, folder: str, checkpoint: str,
                                  max_files_per_trigger: int | None = 1, grace_ms: int = windows.GRACE_MS,
                                  size_ms: int = windows.MINUTE_MS, every: str | None = None) -> StreamingQuery:
    """Publish passenger-car minute counts using Spark's own watermark and state.

    Cheaper than ``minute_count_stream``, but one watermark serves all log
    partitions and moves only between batches: a late record may still be
    counted, and a partition far behind the others loses records.  A window is
    published once, to ``folder/messages``, when the watermark has passed its end.
    """
    cars = segment_stream(spark, source, TRAFFIC_RECORDS, max_files_per_trigger).where(F.col("swiss10Class") == PASSENGER_CAR)
    # Copies are dropped per window, so a record counts until its window closes.
    placed = (cars.withWatermark("ts", f"{grace_ms} milliseconds")
              .select(*RECORD_POSITION, "collector", F.window("ts", f"{size_ms} milliseconds").alias("window"))
              .dropDuplicates([*RECORD_POSITION, "window"]))
    closed = placed.groupBy("collector", "window").agg(F.count(F.lit(1)).alias("n")).select(
        "collector", F.unix_millis("window.start").alias("window_start_ms"), "n")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again must be computed again too, as Spark commits its state on the way.
        store.write_batch(_messages(batch, size_ms), f"{folder}/messages", batch_id)

    return _run(closed, handle, checkpoint, "minute_count_watermark", every)


def _messages(counts: DataFrame, size_ms: int) -> DataFrame:
    end = F.col("window_start_ms") + F.lit(size_ms)
    return counts.select(
        "collector", "window_start_ms", end.alias("window_end_ms"), "n",
        count_message(F.col("n"), F.col("window_start_ms"), end, F.col("collector")).alias("message"),
    )


def drain_minute_counts(spark: SparkSession, folder: str, grace_ms: int = windows.GRACE_MS,
                        size_ms: int = windows.MINUTE_MS) -> None:
    """Declare the end of the input: publish the open windows that the overall
    stream time (the greatest partition clock) has closed, as the batch job would.

    After a drain the stream is finished; it is not meant to be resumed.
    """
    done = store.committed_ids(spark, f"{folder}/state")
    if not done:
        return
    saved = BatchState(spark, f"{folder}/state", STATE_SCHEMA).load(max(done) + 1)
    clock = saved.where(F.col("kind") == "clock").agg(F.max("stream_time_ms")).first()[0]
    if clock is None:
        return
    open_now = saved.where(F.col("kind") == "open").select("collector", "window_start_ms", "n")
    closes = F.col("window_start_ms") + F.lit(size_ms + grace_ms) <= F.lit(clock)
    store.write_batch(_messages(open_now.where(closes), size_ms), f"{folder}/drained", 0)


def published_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All published windows: those finalised while streaming, plus any drained at the end."""
    out = store.read_committed(spark, f"{folder}/messages").drop("batch_id")
    if store.path_exists(spark, f"{folder}/drained"):
        out = out.unionByName(store.read_committed(spark, f"{folder}/drained").drop("batch_id"))
    return out


# Running averages ---------------------------------------------------------------

def running_average_stream(spark: SparkSession, source: str | DataFrame, folder: str, checkpoint: str,
                           max_files_per_trigger: int | None = 1, view: str = "traffic_pw", every: str | None = None,
                           remember: str = REMEMBER) -> StreamingQuery:
    """Maintain per-collector passenger-car means over detection segments arriving in ``source``.

    The passenger cars are declared as the streaming view ``traffic_pw``
    (collector, headway, gap, length).  A log position that arrives again within
    ``remember`` counts once.
    """
    cars = segment_stream(spark, source, TRAFFIC_RECORDS, max_files_per_trigger).where(F.col("swiss10Class") == PASSENGER_CAR)
    seen_once(cars, RECORD_POSITION, remember).select("collector", *MEASURES).createOrReplaceTempView(view)
    return publish_averages(spark.table(view), folder, checkpoint, every)


def publish_averages(cars: DataFrame, folder: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Publish the means of every collector that ``cars`` changes as change rows in ``folder/changelog``.

    Sums and counts are the state of Spark's streaming aggregation: one row per
    collector, kept in the checkpoint.
    """
    def handle(changed: DataFrame, batch_id: int) -> None:
        store.write_batch(changed, f"{folder}/changelog", batch_id)

    return _run(keyed_averages(cars), handle, checkpoint, "running_averages", every, mode="update")


def averages_table(spark: SparkSession, folder: str) -> DataFrame:
    """The averages table: the latest change row per collector."""
    changelog = store.read_committed(spark, f"{folder}/changelog")
    return store.latest_rows(changelog, ["collector"], []).select(
        "collector", "average_headway", "average_gap", "average_length"
    )


# Label enrichment -------------------------------------------------------------

def class_label_enrich_stream(spark: SparkSession, source: str | DataFrame, class_rows_path: str, target: str,
                              checkpoint: str, max_files_per_trigger: int | None = 1, every: str | None = None) -> StreamingQuery:
    """Label detections arriving in ``source`` with the class table as it is when
    each micro-batch runs.

    The class rows are read again for every batch (a stream-static join would
    keep the files it listed at start), folded to the current label per code;
    output is committed once per batch, and each position is written once.
    """
    from loopwise.operators.lookup import latest_by_key, lookup_replace
    from loopwise.schemas import CLASS_ROWS

    stream = segment_stream(spark, source, TRAFFIC_RECORDS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(spark, target, batch_id):
            return
        labels = latest_by_key(spark.read.schema(CLASS_ROWS).parquet(class_rows_path))
        fresh = store.unseen_rows(batch.select(*RECORD_COLUMNS), target, RECORD_POSITION, batch_id)
        store.write_batch(lookup_replace(fresh, labels), target, batch_id)

    return _run(stream, handle, checkpoint, "class_label_enrich", every)


# Class routing ------------------------------------------------------------------

def class_dispatch_stream(spark: SparkSession, source: str | DataFrame, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = 1, every: str | None = None) -> StreamingQuery:
    """Route detection segments arriving in ``source`` to one folder per class topic.

    Each micro-batch is written partitioned by ``topic`` in offset order and
    committed once; positions already routed are skipped.
    """
    from loopwise.operators.routing import TOPIC_FOLDER, in_topic_order, route_by_class

    stream = segment_stream(spark, source, TRAFFIC_RECORDS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(spark, target, batch_id):
            return
        fresh = store.unseen_rows(batch.select(*RECORD_COLUMNS), target, RECORD_POSITION, batch_id)
        store.write_batch(in_topic_order(route_by_class(fresh)), target, batch_id, partition_by=[TOPIC_FOLDER])

    return _run(stream, handle, checkpoint, "class_dispatch", every)
