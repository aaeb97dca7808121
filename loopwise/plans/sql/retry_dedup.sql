WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM (SELECT *, row_number() OVER (PARTITION BY collector, ts, headway, gap, length, swiss10Class ORDER BY log_partition, record_offset) AS rn FROM log) WHERE rn = 1
