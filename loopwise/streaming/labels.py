"""Label enrichment over two streams: detections and the log of class rows.

Either stream may run ahead of the other.  A detection waits until the class
log has passed its time, so that no later class row can change its label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loopwise.operators.lookup import lookup_replace_asof
from loopwise.schemas import CLASS_ROWS, RECORD_COLUMNS, RECORD_POSITION, TRAFFIC_RECORDS
from loopwise.sinks import store
from loopwise.streaming.jobs import REMEMBER, segment_stream, seen_once, started

TOPIC = "traffic_replaced"


def label_stream(spark: SparkSession, records: str | DataFrame, class_rows: str | DataFrame, folder: str, checkpoint: str,
                 every: str | None = None, remember: str = REMEMBER) -> StreamingQuery:
    """Publish each detection of ``records`` once, with the label valid at its time, to ``folder/traffic_replaced``.

    Class rows arrive by ts, then id; detections arrive in any order, and one
    whose log position arrives again within ``remember`` adds nothing.  A
    detection is published once a class row of a later time has arrived.  Every
    batch is stored by day as it arrives, so only the days that the class log
    has newly passed are read again.  ``finish_labels`` publishes the rest.
    """
    detections = seen_once(segment_stream(spark, records, TRAFFIC_RECORDS, None), RECORD_POSITION, remember)
    changes = segment_stream(spark, class_rows, CLASS_ROWS, None)
    both = detections.select(F.lit("record").alias("kind"), F.to_date("ts").alias("day"), *RECORD_COLUMNS).unionByName(
        changes.select(F.lit("class").alias("kind"), F.to_date("ts").alias("day"), *CLASS_ROWS.fieldNames()),
        allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a stop is stored and published again under the same id.
        store.write_batch(batch, f"{folder}/arrived", batch_id, partition_by=["kind", "day"])
        before, now = _class_time(spark, folder, batch_id), _class_time(spark, folder, batch_id + 1)
        ready = _waiting(spark, folder, batch_id, before).where((F.col("ts") < _moment(now)) & (F.col("day") <= F.to_date(_moment(now))))
        store.write_batch(_labelled(spark, folder, ready, batch_id), f"{folder}/{TOPIC}", batch_id)

    return started(both.writeStream.queryName("labels").foreachBatch(handle).option("checkpointLocation", checkpoint), every)


def finish_labels(spark: SparkSession, folder: str) -> None:
    """Declare the end of both streams: publish the detections that still wait.  The stream isn't resumed afterwards."""
    done = store.committed_ids(spark, f"{folder}/{TOPIC}")
    if done and not store.path_exists(spark, f"{folder}/ended"):
        last = max(done)
        rest = _waiting(spark, folder, last + 1, _class_time(spark, folder, last + 1))
        store.write_batch(_labelled(spark, folder, rest, last), f"{folder}/ended", 0)


def published_labels(spark: SparkSession, folder: str) -> DataFrame:
    """All detections published so far."""
    out = store.read_committed(spark, f"{folder}/{TOPIC}")
    if store.path_exists(spark, f"{folder}/ended"):
        out = out.unionByName(store.read_committed(spark, f"{folder}/ended"))
    return out.select(*RECORD_COLUMNS)


def _arrived(spark: SparkSession, folder: str, kind: str, before: int) -> DataFrame:
    return store.read_committed(spark, f"{folder}/arrived", before=before).where(F.col("kind") == kind)


def _class_time(spark: SparkSession, folder: str, before: int) -> int | None:
    """The time, in microseconds, that the class log had reached with the batches below ``before``."""
    return _arrived(spark, folder, "class", before).agg(F.unix_micros(F.max("ts"))).first()[0]


def _moment(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _waiting(spark: SparkSession, folder: str, batch_id: int, since: int | None) -> DataFrame:
    """Detections of batch ``batch_id``, and earlier ones that the class log had not passed at ``since``."""
    rows = _arrived(spark, folder, "record", batch_id + 1)
    if since is None:
        return rows
    held = (F.col("day") >= F.to_date(_moment(since))) & (F.col("ts") >= _moment(since))
    return rows.where((F.col("batch_id") == batch_id) | held)


def _labelled(spark: SparkSession, folder: str, rows: DataFrame, batch_id: int) -> DataFrame:
    classes = _arrived(spark, folder, "class", batch_id + 1).select(*CLASS_ROWS.fieldNames())
    return lookup_replace_asof(rows.select(*RECORD_COLUMNS), classes)
