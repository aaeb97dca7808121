"""Model jobs over the detection log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopwise.operators import models
from loopwise.plans.records import log


def vehicle_class_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class code of every labelled record from length, headway and gap."""
    labelled = models.labelled_records(log(spark, root))
    model = models.fit_class_model(labelled)
    return models.predict_class(model, labelled).select("log_partition", "record_offset", "predicted")


def length_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """How unusual each detection's length, headway and gap are for its station and class."""
    return models.anomaly_scores(log(spark, root))


def flow_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next hour's passenger-car count per collector, with a one-hour backtest."""
    return models.flow_forecast(log(spark, root))
