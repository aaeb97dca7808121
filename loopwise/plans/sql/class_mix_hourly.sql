WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT collector, to_timestamp(epoch_ms(ts) // 3600000 * 3600) AS hour_start, swiss10Class, count(*) AS n FROM log GROUP BY ALL
