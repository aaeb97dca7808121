SELECT DISTINCT seq, log_partition, collector, ts, line FROM feed_lines
