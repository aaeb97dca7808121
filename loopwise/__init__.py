"""loopwise: road-traffic detection analytics on Spark.

Counting stations ("collectors") report every passing vehicle as one JSON line.
This package turns those raw feeds into typed detection logs, routes them by
vehicle class, counts them in event-time windows with a grace period, keeps
running averages per station, enriches them from an incrementally copied class
table, and imports and exports framed Avro records -- as batch jobs over stored
history and as restartable Structured Streaming jobs over arriving files.

Layout:
    sources/    declared-schema readers for feeds, topic logs and the class table
    sinks/      idempotent writers for topic tables, changelogs and quarantine tables
    functions/  Column-level building blocks (strict JSON, Avro framing, time keys)
    operators/  DataFrame -> DataFrame operators (ingest, routing, windows, lookups, ...)
    plans/      whole jobs over a folder of tables, one function per job
    streaming/  Structured Streaming forms of the ingest, count and average jobs
"""

__version__ = "0.1.0"
