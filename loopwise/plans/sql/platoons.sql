WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), t AS (SELECT collector, epoch_ms(ts) AS t FROM log), g AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY collector ORDER BY t) IS NULL OR t - lag(t) OVER (PARTITION BY collector ORDER BY t) > 2000 THEN 1 ELSE 0 END AS s FROM t), r AS (SELECT *, sum(s) OVER (PARTITION BY collector ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM g) SELECT collector, (to_timestamp(0) + to_milliseconds(min(t))) AS platoon_start, (to_timestamp(0) + to_milliseconds(max(t))) AS platoon_end, count(*) AS vehicles FROM r GROUP BY collector, run HAVING count(*) >= 3
