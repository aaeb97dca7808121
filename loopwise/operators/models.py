"""Learned and statistical models over detections: class prediction, anomaly scores, flow forecasts."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.timekeys import MINUTE_MS, epoch_ms, floor_to
from loopwise.schemas import CLASS_CODES, PASSENGER_CAR

FEATURES = ["length", "headway", "gap", "occupancy_ms", "length_per_ms"]


def with_class_features(df: DataFrame) -> DataFrame:
    """Length, headway and gap plus two derived features: the time the vehicle
    covers the loop (headway - gap) and length over that time (a speed proxy)."""
    occ = (F.col("headway") - F.col("gap")).cast("double")
    return df.withColumns({
        "occupancy_ms": occ,
        "length_per_ms": F.when(occ > 0, F.col("length") / occ).otherwise(F.lit(-1.0)),
    })


def fit_class_model(labelled: DataFrame, num_trees: int = 20, max_depth: int = 10, seed: int = 7) -> PipelineModel:
    """Random forest from the detection measures to the class code (distributed training)."""
    indexer = StringIndexer(inputCol="swiss10Class", outputCol="_label", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                                    numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=seed)
    pipeline = Pipeline(stages=[indexer, assembler, forest])
    model = pipeline.fit(with_class_features(labelled))
    labels = model.stages[0].labels
    return PipelineModel(stages=[*model.stages, IndexToString(inputCol="_prediction", outputCol="predicted",
                                                              labels=labels)])


def predict_class(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted``, one of the class codes the model was trained on."""
    out = model.transform(with_class_features(df))
    return out.drop("_label", "_features", "_prediction", "rawPrediction", "probability", *FEATURES[3:])


def labelled_records(records: DataFrame) -> DataFrame:
    """Records whose class is one of the ten codes."""
    return records.where(F.col("swiss10Class").isin(CLASS_CODES))


# Anomaly scores ---------------------------------------------------------------

# Scale of the median absolute deviation to a standard deviation under normality.
MAD_SCALE = 1.4826
ANOMALY_THRESHOLD = 3.5


def _robust_stats(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    medians = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_n"),
        *[F.percentile_approx(expr, 0.5, 10_000).alias(f"{name}_median") for name, expr in measures.items()],
    )
    dev = df.join(medians, keys)
    mads = dev.groupBy(*keys).agg(*[
        F.percentile_approx(F.abs(expr - F.col(f"{name}_median")), 0.5, 10_000).alias(f"{name}_mad")
        for name, expr in measures.items()
    ])
    return medians.join(mads, keys)


# Scale of each measure where most of a group is equal, so that it still shows its outliers.
LEAST_SCALE = {"length": 10.0, "log_headway": 0.05, "log_gap": 0.05}


def anomaly_scores(records: DataFrame, keys: tuple[str, ...] = ("collector", "swiss10Class")) -> DataFrame:
    """Robust z-scores of length, log headway and log gap within each (collector, class).

    Group medians and median absolute deviations come from mergeable quantile
    sketches; the per-group table (one row per station and class) is joined
    back.  ``score`` is the largest absolute z; a record is
    flagged when it exceeds 3.5.
    """
    keys = list(keys)
    measures = {
        "length": F.col("length").cast("double"),
        "log_headway": F.log1p(F.greatest(F.col("headway"), F.lit(0)).cast("double")),
        "log_gap": F.log1p(F.greatest(F.col("gap"), F.lit(0)).cast("double")),
    }
    stats = _robust_stats(records, keys, measures)
    joined = records.join(stats, keys)
    zs = {}
    for name, expr in measures.items():
        scale = F.when(F.col(f"{name}_mad") > 0, F.col(f"{name}_mad") * F.lit(MAD_SCALE)).otherwise(F.lit(LEAST_SCALE[name]))
        zs[f"{name}_z"] = (expr - F.col(f"{name}_median")) / scale
    scored = joined.select("log_partition", "record_offset", *keys, "group_n",
                           *[z.alias(n) for n, z in zs.items()])
    score = F.greatest(*[F.abs(F.col(n)) for n in zs])
    return scored.withColumn("score", score).withColumn(
        "is_anomaly", F.coalesce(F.col("score") > F.lit(ANOMALY_THRESHOLD), F.lit(False)))


# Flow forecast ------------------------------------------------------------------

def flow_forecast(records: DataFrame, lookback_min: int = 180, half_life_min: float = 30.0,
                  horizon_min: int = 60, code: str = PASSENGER_CAR) -> DataFrame:
    """Forecast the next ``horizon_min`` minutes of passenger cars per collector.

    The per-minute counts of the last ``lookback_min`` minutes before the end of
    the data are averaged with exponentially decaying weights (minutes without
    a record count as zero), and the rate is scaled to the horizon.  The same
    method applied one horizon earlier gives a backtest against what was
    actually counted in the last horizon.
    """
    pw = records.where(F.col("swiss10Class") == code)
    per_minute = pw.groupBy("collector", floor_to(epoch_ms("ts"), MINUTE_MS).alias("minute_ms")).agg(
        F.count(F.lit(1)).alias("n"))
    end_ms = pw.agg(floor_to(F.max(epoch_ms("ts")), MINUTE_MS) + F.lit(MINUTE_MS)).scalar()
    decay = math.log(2.0) / half_life_min
    total_weight = sum(math.exp(-decay * (k + 1)) for k in range(lookback_min))

    def rate(origin: Column) -> Column:
        age = (origin - F.col("minute_ms")) / F.lit(MINUTE_MS)
        inside = (age >= 1) & (age <= lookback_min)
        return F.sum(F.when(inside, F.col("n") * F.exp(-F.lit(decay) * age)).otherwise(F.lit(0.0))) / F.lit(total_weight)

    back_origin = end_ms - F.lit(horizon_min * MINUTE_MS)
    actual_last = F.sum(F.when(F.col("minute_ms") >= back_origin, F.col("n")).otherwise(F.lit(0)))
    out = per_minute.groupBy("collector").agg(
        rate(end_ms).alias("rate_per_minute"),
        rate(back_origin).alias("backtest_rate"),
        actual_last.alias("backtest_actual"),
    )
    return out.select(
        "collector",
        F.timestamp_millis(end_ms).alias("forecast_start"),
        F.timestamp_millis(end_ms + F.lit(horizon_min * MINUTE_MS)).alias("forecast_end"),
        (F.col("rate_per_minute") * F.lit(horizon_min)).alias("predicted_count"),
        (F.col("backtest_rate") * F.lit(horizon_min)).alias("backtest_predicted"),
        "backtest_actual",
    )
