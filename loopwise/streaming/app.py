"""The whole application as chained streams, each reading the topic of the one before.

    feed lines -> ingest -> traffic -> dispatch -> classes -> minute-count, averages
                            traffic -> enrich -> traffic_replaced

Record topics are written by Spark's file sink, whose log lists the files of
completed batches.  A stream that reads such a topic follows this log, so it
sees every record once, whatever stops and restarts happen.  Each job keeps its
progress and state in a checkpoint of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loopwise.functions.feedjson import with_feed_parse
from loopwise.operators.ingest import drop_heartbeats
from loopwise.operators.lookup import latest_by_key, lookup_replace
from loopwise.operators.routing import TOPIC_FOLDER, log_scan, route_by_class
from loopwise.schemas import DETECTION_COLUMNS, PASSENGER_CAR_TOPIC, RECORD_COLUMNS, RECORD_POSITION, TRAFFIC_RECORDS
from loopwise.sinks import store
from loopwise.streaming import jobs

# Topic of each job, in the order in which records pass through them.
TRAFFIC = "traffic"
CLASSES = "classes"
MINUTE_COUNTS = "traffic-SWISS10_PW-minute-count"
AVERAGES = "traffic-SWISS10_PW_avg"
ENRICHED = "traffic_replaced"

_RECORDS = "log_partition int, record_offset bigint, collector string, ts timestamp, headway int, gap int, length int, swiss10Class string"
_SCHEMAS = {TRAFFIC: _RECORDS, ENRICHED: _RECORDS, CLASSES: f"{_RECORDS}, topic string, {TOPIC_FOLDER} string"}


class TrafficApp:
    """The five jobs over one stream of feed lines, with topics and checkpoints under ``folder``.

    ``lines`` is any streaming DataFrame with the columns of the feed, such as
    files or a broker's topic, or a folder of Parquet segments.  Lines arrive in
    order of ``seq`` in each log partition; a line that arrives again within
    ``remember`` adds nothing.  ``class_rows`` is the class table, read when the
    jobs start.  ``log_partitions`` lists the partitions of the feed: while one
    of them has sent no passenger car, no minute is final.

    ``run_available`` handles what has arrived and returns; ``start`` goes on
    until ``stop``.  Both go on where the last run stopped, also after a crash.
    ``finish`` declares the end of the input: every job in turn handles all that
    its predecessor published, and the counts of the last minutes are published.
    """

    def __init__(self, spark: SparkSession, lines: str | DataFrame, class_rows: DataFrame, folder: str,
                 log_partitions: Sequence[int] = (), remember: str = jobs.REMEMBER):
        self.spark = spark
        self.lines = lines
        self.class_rows = class_rows
        self.folder = folder
        self.log_partitions = log_partitions
        self.remember = remember
        self.running: list[StreamingQuery] = []

    def topic(self, name: str) -> DataFrame:
        """The records published to a record topic so far."""
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.folder}/{name}")

    def minute_counts(self) -> DataFrame:
        return jobs.published_minute_counts(self.spark, f"{self.folder}/{MINUTE_COUNTS}")

    def averages(self) -> DataFrame:
        return jobs.averages_table(self.spark, f"{self.folder}/{AVERAGES}")

    def _stream(self, name: str) -> DataFrame:
        return self.spark.readStream.schema(_SCHEMAS[name]).parquet(f"{self.folder}/{name}")

    def _publish(self, rows: DataFrame, name: str, every: str | None, partition_by: Sequence[str] = ()) -> StreamingQuery:
        writer = rows.writeStream.queryName(name).format("parquet").outputMode("append").option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return jobs.started(writer, every, f"{self.folder}/{name}")

    def _ingest(self, every: str | None) -> StreamingQuery:
        lines = jobs.segment_stream(self.spark, self.lines, jobs.FEED_LINES, None)
        accepted = with_feed_parse(self.spark, drop_heartbeats(lines)).where(F.col("reason").isNull())
        records = accepted.select(*DETECTION_COLUMNS).withColumnRenamed("seq", "record_offset")
        return self._publish(jobs.seen_once(records, RECORD_POSITION, self.remember).select(*RECORD_COLUMNS), TRAFFIC, every)

    def _dispatch(self, every: str | None) -> StreamingQuery:
        routed = route_by_class(self._stream(TRAFFIC)).withColumn(TOPIC_FOLDER, F.md5("topic"))
        return self._publish(routed, CLASSES, every, [TOPIC_FOLDER])

    def _enrich(self, every: str | None) -> StreamingQuery:
        labelled = lookup_replace(self._stream(TRAFFIC), latest_by_key(self.class_rows))
        return self._publish(labelled.select(*RECORD_COLUMNS), ENRICHED, every)

    def _passenger_cars(self) -> DataFrame:
        return log_scan(self._stream(CLASSES), PASSENGER_CAR_TOPIC).select(*TRAFFIC_RECORDS.fieldNames())

    def _count(self, every: str | None) -> StreamingQuery:
        return jobs.minute_count_stream(
            self.spark, self._passenger_cars(), f"{self.folder}/{MINUTE_COUNTS}", f"{self.folder}/checkpoints/{MINUTE_COUNTS}",
            log_partitions=self.log_partitions, every=every)

    def _average(self, every: str | None) -> StreamingQuery:
        return jobs.publish_averages(self._passenger_cars(), f"{self.folder}/{AVERAGES}",
                                     f"{self.folder}/checkpoints/{AVERAGES}", every)

    def run_available(self) -> None:
        """Let every job in turn handle what has arrived for it."""
        if store.path_exists(self.spark, f"{self.folder}/{MINUTE_COUNTS}/drained"):
            raise RuntimeError(f"the input of {self.folder} has been declared ended")
        for job in (self._ingest, self._dispatch, self._enrich, self._count, self._average):
            job(None)

    def start(self, every: str = "10 seconds") -> list[StreamingQuery]:
        """Run all jobs side by side, each with a batch ``every`` interval, until ``stop``."""
        # A topic must exist before a stream can follow it.
        self.run_available()
        self.running = [job(every) for job in (self._ingest, self._dispatch, self._enrich, self._count, self._average)]
        return self.running

    def stop(self) -> None:
        for query in self.running:
            query.stop()
        self.running = []

    def finish(self) -> None:
        """Declare the end of the input."""
        self.stop()
        self.run_available()
        jobs.drain_minute_counts(self.spark, f"{self.folder}/{MINUTE_COUNTS}")

    def summary(self) -> DataFrame:
        """(job, topic, records) of every topic that holds records; of the averages, the collectors that have some."""
        def counted(job: str, topic: str, rows: DataFrame) -> DataFrame:
            return rows.agg(F.count("*").alias("records")).select(F.lit(job).alias("job"), F.lit(topic).alias("topic"), "records")

        per_class = self.topic(CLASSES).groupBy("topic").agg(F.count("*").alias("records"))
        return (counted("ingest", TRAFFIC, self.topic(TRAFFIC))
                .unionByName(per_class.select(F.lit("dispatch").alias("job"), "topic", "records"))
                .unionByName(counted("minute-count", MINUTE_COUNTS, self.minute_counts()))
                .unionByName(counted("averages", AVERAGES, self.averages()))
                .unionByName(counted("enrich", ENRICHED, self.topic(ENRICHED))).where("records > 0"))
