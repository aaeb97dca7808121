SELECT seq, log_partition, collector, ts, line FROM feed_lines WHERE line IS NOT NULL AND NOT contains(line, 'alive')
