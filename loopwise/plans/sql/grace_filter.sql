WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), pw AS (SELECT *, epoch_ms(ts) AS t FROM log WHERE swiss10Class = 'SWISS10_PW'), timed AS (SELECT *, t // 60000 * 60000 AS start_ms, max(t) OVER (PARTITION BY log_partition ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms FROM pw) SELECT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM timed WHERE NOT coalesce(start_ms + 61000 <= stream_ms, false)
