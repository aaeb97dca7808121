WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT collector, swiss10Class, epoch_ms(ts) // 60000 * 60000 AS window_start_ms, count(*) AS n FROM log GROUP BY ALL
