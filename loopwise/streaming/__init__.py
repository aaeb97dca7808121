"""Structured Streaming forms of the ingest, minute-count and averages jobs.

Sources are file streams over landing folders of Parquet log segments with a
checkpoint per query.  Each micro-batch is handled in ``foreachBatch`` with the
same distributed operators as the batch jobs; what must survive between
batches (stream time per log partition, open windows, running sums, seen
positions) is kept in small versioned tables under the query's folder, one
version per batch id.  A batch replayed after a restart reads the state of the
previous batch and overwrites its own output, so results are written exactly
once.
"""
