"""Text messages published by the counting jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Message of the minute-count topic: count, window bounds in epoch ms, collector.
COUNT_MESSAGE = "counted %d objects in window Window{startMs=%d, endMs=%d} for collector %s"


def count_message(n: Column, start_ms: Column, end_ms: Column, collector: Column) -> Column:
    return F.format_string(COUNT_MESSAGE, n, start_ms, end_ms, collector)
