WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), pw AS (SELECT *, epoch_ms(ts) AS t FROM log WHERE swiss10Class = 'SWISS10_PW') SELECT log_partition, record_offset, collector, avg(headway) OVER w AS average_headway, avg(gap) OVER w AS average_gap, avg(length) OVER w AS average_length FROM pw WINDOW w AS (PARTITION BY collector ORDER BY ts, log_partition, record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
