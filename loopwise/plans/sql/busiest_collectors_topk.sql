WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), c AS (SELECT collector, count(*) AS n FROM log WHERE swiss10Class = 'SWISS10_PW' GROUP BY collector) SELECT CAST(row_number() OVER (ORDER BY n DESC, collector) AS INTEGER) AS rank, collector, n FROM c ORDER BY rank LIMIT 10
