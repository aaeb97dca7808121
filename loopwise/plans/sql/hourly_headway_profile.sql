WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT collector, CAST(epoch_ms(ts) // 3600000 % 24 AS INTEGER) AS hour_of_day, count(*) AS n, avg(headway) AS avg_headway_ms, CAST(count(DISTINCT epoch_ms(ts) // 86400000) AS INTEGER) AS days FROM log GROUP BY ALL
