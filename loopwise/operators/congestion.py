"""Congestion at a counting station, told from the station's own normal traffic.

On a loop, occupancy is the share of time it is covered, and the mean speed of
an interval is the length of its vehicles over the time that they covered it.
In free traffic occupancy grows with flow while speed hardly changes.  When
traffic breaks down, speed falls and occupancy rises far beyond what is normal
for the same flow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.timekeys import epoch_ms, floor_to

INTERVAL_MS = 300_000
# Intervals with fewer vehicles tell nothing about the traffic.
LEAST_VEHICLES = 5
# Normal values are medians over intervals of similar flow: so many bands up to the station's highest flow.
FLOW_BANDS = 5
# Congestion starts below the first share of the normal speed, and ends from the second on.
STARTS_BELOW = 0.6
ENDS_FROM = 0.8
# To start, it also takes this multiple of the normal occupancy, and this occupancy at least: slow vehicles on an empty road are no congestion.
OCCUPANCY_RATIO = 1.25
LEAST_OCCUPANCY = 0.05
# Without a telling interval for so long, an episode is over.
SILENCE_MS = 3 * INTERVAL_MS
_KMH_PER_CM_PER_MS = 36.0


def interval_states(detections: DataFrame, interval_ms: int = INTERVAL_MS, least_vehicles: int = LEAST_VEHICLES) -> DataFrame:
    """(collector, start_ms, vehicles, speed_kmh, occupancy) of every interval with enough vehicles.

    ``detections(collector, ts, occupancy, headway, gap, length)``: a missing
    occupancy is the time between front and tail, headway less gap.  Vehicles
    without a length, or with a covered time that is not positive or longer
    than an interval, don't count.
    """
    covered = F.coalesce(F.col("occupancy").cast("long"), F.col("headway").cast("long") - F.col("gap"))
    usable = detections.select("collector", floor_to(epoch_ms("ts"), interval_ms).alias("start_ms"), "length", covered.alias("covered"))
    return (usable.where((F.col("length") > 0) & F.col("covered").between(1, interval_ms))
            .groupBy("collector", "start_ms").agg(
                F.count("*").alias("vehicles"),
                (F.sum("length") / F.sum("covered") * F.lit(_KMH_PER_CM_PER_MS)).alias("speed_kmh"),
                (F.sum("covered") / F.lit(interval_ms)).alias("occupancy"))
            .where(F.col("vehicles") >= least_vehicles))


def with_normal_values(states: DataFrame, bands: int = FLOW_BANDS) -> DataFrame:
    """Add ``normal_speed_kmh`` and ``normal_occupancy``: the station's medians at a similar flow."""
    highest = states.groupBy("collector").agg(F.max("vehicles").alias("highest"))
    banded = states.join(highest, "collector").withColumn("band", F.ceil(F.col("vehicles") * bands / F.col("highest"))).drop("highest")
    normal = banded.groupBy("collector", "band").agg(
        F.percentile_approx("speed_kmh", 0.5).alias("normal_speed_kmh"), F.percentile_approx("occupancy", 0.5).alias("normal_occupancy"))
    return banded.join(normal, ["collector", "band"]).drop("band")


def congestion_episodes(detections: DataFrame, starts_below: float = STARTS_BELOW, ends_from: float = ENDS_FROM,
                        interval_ms: int = INTERVAL_MS, silence_ms: int = SILENCE_MS) -> DataFrame:
    """Periods in which traffic at a station has broken down.

    An episode starts with an interval below ``starts_below`` of the normal
    speed whose occupancy is too high for its flow, and lasts until one reaches
    ``ends_from`` of it, so that traffic on the edge makes one episode.
    Columns: collector, start and end of the episode, its ``vehicles``, the
    lowest and the normal speed, and the highest occupancy (0 to 1).

    Records are aggregated to one row per station and interval first, so the
    windows over a station stay small whatever its traffic.
    """
    states = with_normal_values(interval_states(detections, interval_ms))
    share = F.col("speed_kmh") / F.col("normal_speed_kmh")
    starts = (share < starts_below) & (F.col("occupancy") >= F.greatest(
        F.lit(LEAST_OCCUPANCY), OCCUPANCY_RATIO * F.col("normal_occupancy")))
    in_time = Window.partitionBy("collector").orderBy("start_ms")
    resumes = F.coalesce(F.col("start_ms") - F.lag("start_ms").over(in_time) > silence_ms, F.lit(True))
    # After a silence, and from the upper level on, traffic counts as free; between the levels the last sign holds.
    sign = F.when(starts, True).when((share >= ends_from) | F.col("resumes"), False)
    marked = (states.withColumn("resumes", resumes)
              .withColumn("congested", F.last(sign, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))))
    begins = F.col("congested") & (F.col("resumes") | ~F.lag("congested", 1, False).over(in_time))
    numbered = marked.withColumn("episode", F.count_if(begins).over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.where("congested").groupBy("collector", "episode").agg(
        F.timestamp_millis(F.min("start_ms")).alias("start"), F.timestamp_millis(F.max("start_ms") + interval_ms).alias("end"),
        F.sum("vehicles").alias("vehicles"), F.min("speed_kmh").alias("lowest_speed_kmh"),
        F.max("normal_speed_kmh").alias("normal_speed_kmh"), F.max("occupancy").alias("highest_occupancy")).drop("episode")
