WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), pw AS (SELECT *, epoch_ms(ts) AS t FROM log WHERE swiss10Class = 'SWISS10_PW'),
timed AS (
  SELECT *, t // 60000 * 60000 AS start_ms,
    max(t) OVER (PARTITION BY log_partition ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
  FROM pw),
c AS (
  SELECT collector, start_ms AS window_start_ms, count(*) AS n,
    count(*) FILTER (NOT coalesce(start_ms + 61000 <= stream_ms, false)) AS published_n
  FROM timed GROUP BY ALL)
SELECT collector, window_start_ms, published_n, n,
  'counted ' || n || ' objects in window Window{startMs=' || window_start_ms || ', endMs=' || (window_start_ms + 60000)
    || '} for collector ' || collector AS message
FROM c
WHERE n <> published_n AND window_start_ms + 61000 <= (SELECT max(t) FROM pw)
