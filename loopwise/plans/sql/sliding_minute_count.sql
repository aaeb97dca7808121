WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), pw AS (SELECT *, epoch_ms(ts) AS t FROM log WHERE swiss10Class = 'SWISS10_PW'), s AS (SELECT collector, t // 10000 * 10000 - k * 10000 AS window_start_ms FROM pw, range(6) r(k)) SELECT collector, window_start_ms, count(*) AS n FROM s GROUP BY ALL
