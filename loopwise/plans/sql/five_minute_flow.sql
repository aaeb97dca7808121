WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT collector, epoch_ms(ts) // 300000 * 300000 AS interval_start_ms, count(*) AS count_all, count(*) * 12 AS flow_per_hour, avg(headway) AS avg_headway_ms, avg(length) AS avg_length_cm FROM log GROUP BY ALL
