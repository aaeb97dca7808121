"""Jobs over the raw captured feed (``feed_lines``)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.feedjson import HEARTBEAT_MARKER, REJECT_REASONS, with_feed_parse
from loopwise.operators import congestion, ingest, quality
from loopwise.schemas import DETECTION_COLUMNS, FEED_POSITION
from loopwise.session import new_run_dir
from loopwise.sinks import store
from loopwise.sources.feed import read_text_captures
from loopwise.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The captured feed lines."""
    return read_table(spark, root, "feed_lines")


def _accepted_and_rejects(spark: SparkSession, lines: DataFrame,
                          spread: bool = True) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Accepted lines with their parsed fields, and a function for the rejects per
    reason, which are counted while the accepted lines are written."""
    early, late = Observation("feed_dropped"), Observation("feed_rejects")
    heartbeat = F.col("line").contains(HEARTBEAT_MARKER)
    seen = lines.observe(early, F.count_if(F.col("line").isNull()).alias("null"), F.count_if(heartbeat).alias("heartbeat"))
    checked = with_feed_parse(spark, ingest.drop_heartbeats(seen), spread=spread)
    reasons = [r for r in REJECT_REASONS if r not in ("null", "heartbeat")]
    counted = checked.observe(late, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    return counted.where(F.col("reason").isNull()), lambda: spark.createDataFrame(
        list({**early.get, **late.get}.items()), "reason string, n bigint")


def ingest_detections(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """The feed ingest job: drop heartbeats, parse, validate, project, key and append.

    Heartbeats and null lines go before the parser sees them.  Rejected lines
    are counted per reason as they are read, copies included, and each run's
    counts stored at ``<target>_rejects`` (reason, n).  Every log position is in
    the detection table once: a run over a feed that has grown adds its new
    lines, and one over the same feed adds nothing.
    """
    accepted, rejects = _accepted_and_rejects(spark, lines)
    run = max(store.committed_ids(spark, target), default=-1) + 1
    store.append_unseen(accepted.select(*DETECTION_COLUMNS), target, FEED_POSITION, span=lines,
                        before_commit=lambda: store.write_batch(rejects(), f"{target}_rejects", run))
    return store.read_committed(spark, target).drop("batch_id")


def ingest_text_captures(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Ingest text captures (``folder/collector=<id>/`` of NDJSON files) into the detection table ``target``.

    Text has no log position, so equal lines of a collector are one detection.
    The table keeps a digest of each line: a capture read again, or divided
    among other files, adds nothing.  ``ts`` is the payload's receive time, and
    reject counts per run are stored at ``<target>_rejects``.
    """
    accepted, rejects = _accepted_and_rejects(spark, read_text_captures(spark, folder).select("collector", "line"), spread=False)
    found = ingest.identified_lines(accepted).drop("reason").dropDuplicates(["collector", "line_digest"])
    done = store.committed_ids(spark, target)
    if done:
        known = store.read_committed(spark, target).select(F.col("collector").alias("known"), "line_digest")
        found = found.join(known, found["collector"].eqNullSafe(known["known"])
                           & (found["line_digest"] == known["line_digest"]), "left_anti")
    batch_id = max(done, default=-1) + 1
    store.write_batch(found, target, batch_id)
    store.write_batch(rejects(), f"{target}_rejects", batch_id)
    return store.read_committed(spark, target).drop("batch_id", "line_digest")


def feed_ingest(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed detection records from the raw feed, appended to the detection table ``target``
    (a new one by default); a second run on the same target adds only lines that are new."""
    return ingest_detections(spark, feed(spark, root), target or new_run_dir(spark, "feed_ingest") + "/detections")


def feed_scan(spark: SparkSession, root: str, collectors: list[str] | None = None) -> DataFrame:
    """Feed lines of the chosen collectors (all by default)."""
    return ingest.feed_scan(feed(spark, root), collectors)


def drop_heartbeats(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines without the heartbeat marker, tested before parsing."""
    return ingest.drop_heartbeats(feed(spark, root))


def parse_detections(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every well-formed feed line."""
    return ingest.parse_detections(spark, feed(spark, root))


def skip_invalid(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines that make complete, valid detections."""
    return ingest.skip_invalid(spark, feed(spark, root))


def project_detection(spark: SparkSession, root: str) -> DataFrame:
    """Accepted detections reduced to the kept measures, class and envelope."""
    return ingest.project_detection(spark, feed(spark, root))


def key_and_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Accepted detections keyed by configured collector, stamped with ingestion time."""
    return ingest.key_and_stamp(ingest.project_detection(spark, feed(spark, root)))


def feed_reject_audit(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of rejected feed lines with their first failing reason."""
    target = new_run_dir(spark, "feed_reject_audit") + "/quarantine"
    store.append_once(ingest.reject_audit(spark, feed(spark, root)), target, 0)
    return store.read_committed(spark, target).drop("batch_id")


def reject_replay(spark: SparkSession, root: str, new_fields: Sequence[str] = ("speed",),
                  target: str | None = None) -> DataFrame:
    """Quarantined lines ingested again once the feed may carry ``new_fields``.

    Under ``target`` (a new folder by default) the recovered rows are appended to
    ``detections`` after the ingested ones, and each run's batch of ``quarantine``
    holds the lines that stay out.  Returned are all recovered rows; a second
    run on the same target adds only those that are new, also when the feed
    gains a further field later.
    """
    target = target or new_run_dir(spark, "reject_replay")
    detections = f"{target}/detections"
    ingest_detections(spark, feed(spark, root), detections)
    rejected = feed_reject_audit(spark, root)
    store.append_unseen(ingest.recovered_rejects(spark, rejected, new_fields), detections, FEED_POSITION, span=rejected)
    table = store.read_committed(spark, detections).drop("batch_id")
    recovered = table.join(rejected.select(*FEED_POSITION), FEED_POSITION, "left_semi").select(*table.columns)
    run = max(store.committed_ids(spark, f"{target}/quarantine"), default=-1) + 1
    store.write_batch(rejected.join(recovered, FEED_POSITION, "left_anti"), f"{target}/quarantine", run)
    return recovered


def feed_reject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed lines per collector and reason."""
    return quality.reject_counts(spark, feed(spark, root))


def heartbeat_liveness(spark: SparkSession, root: str) -> DataFrame:
    """Lines, heartbeats and accepted detections per collector and hour."""
    return quality.heartbeat_liveness(spark, feed(spark, root))


def station_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """Gapless minute counts of passenger cars per collector; null where no line arrived at all."""
    return quality.minute_series(spark, feed(spark, root))


def feed_outages(spark: SparkSession, root: str, threshold_s: float = 300.0) -> DataFrame:
    """Periods longer than the threshold without any feed line, per collector."""
    return quality.feed_outages(feed(spark, root), threshold_s)


def congestion_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a station's traffic had broken down, against its own normal speed and occupancy."""
    accepted = ingest.accepted_lines(spark, ingest.drop_heartbeats(feed(spark, root)))
    return congestion.congestion_episodes(ingest.distinct_positions(
        accepted.select(*FEED_POSITION, "collector", "ts", "occupancy", "headway", "gap", "length")))


def capture_replay_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The feed with lines repeated by capture replays removed, written as a table."""
    target = new_run_dir(spark, "capture_replay_dedup") + "/feed"
    store.append_once(ingest.distinct_positions(feed(spark, root)), target, 0)
    return store.read_committed(spark, target).drop("batch_id")


def seqnum_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing detection sequence numbers per collector."""
    return quality.seqnum_gaps(spark, feed(spark, root))


def uid_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Accepted detections whose payload station id differs from the collector."""
    return quality.uid_mismatch(spark, feed(spark, root))


def status_flag_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of accepted detections carrying a status flag, per collector."""
    return quality.status_flag_share(spark, feed(spark, root))


def clock_skew_stats(spark: SparkSession, root: str) -> DataFrame:
    """Ingestion time minus payload receive time, per collector."""
    return quality.clock_skew_stats(spark, feed(spark, root))


def direction_split(spark: SparkSession, root: str) -> DataFrame:
    """Accepted detections per collector and direction."""
    return quality.direction_split(spark, feed(spark, root))


def traffic_change_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each station's traffic against the day before, over the hours it delivered on both days."""
    return quality.change_from_day_before(spark, feed(spark, root))
