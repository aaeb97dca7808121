WITH vehicles AS (SELECT DISTINCT collector, ts, headway, gap, length, swiss10Class FROM traffic_records), hours AS (SELECT collector, epoch_ms(ts) // 3600000 AS hour, count(*) AS n, count(*) FILTER (WHERE swiss10Class IN ('SWISS10_BUS', 'SWISS10_LKW', 'SWISS10_LZ', 'SWISS10_SZ')) AS heavy FROM vehicles GROUP BY ALL), ranked AS (SELECT *, row_number() OVER (PARTITION BY collector ORDER BY n DESC, hour) AS place FROM hours) SELECT collector, CAST(sum(n) AS BIGINT) AS vehicles, CAST(count(DISTINCT hour // 24) AS INTEGER) AS days, sum(n) / count(DISTINCT hour // 24) AS avg_daily, to_timestamp(max(hour) FILTER (WHERE place = 1) * 3600) AS peak_hour_start, max(n) AS peak_hour_vehicles, sum(heavy) / sum(n) AS heavy_share FROM ranked GROUP BY collector
