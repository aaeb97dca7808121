WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT to_timestamp(epoch_ms(ts) // 3600000 * 3600) AS hour_start, count(DISTINCT collector) AS collectors, count(*) AS records FROM log GROUP BY ALL
