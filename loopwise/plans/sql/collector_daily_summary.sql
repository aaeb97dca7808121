WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT collector, CAST(to_timestamp(epoch_ms(ts) // 86400000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE swiss10Class = 'SWISS10_PW') AS pw, min(ts) AS first_ts, max(ts) AS last_ts, avg(headway) AS avg_headway_ms FROM log GROUP BY ALL
