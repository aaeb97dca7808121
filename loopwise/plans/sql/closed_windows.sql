WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), pw AS (SELECT *, epoch_ms(ts) AS t FROM log WHERE swiss10Class = 'SWISS10_PW'), c AS (SELECT collector, t // 60000 * 60000 AS window_start_ms, t // 60000 * 60000 + 60000 AS window_end_ms, count(*) AS n FROM pw GROUP BY ALL) SELECT * FROM c WHERE window_start_ms + 61000 <= (SELECT max(t) FROM pw)
