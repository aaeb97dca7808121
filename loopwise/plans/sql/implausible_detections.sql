WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT * FROM (SELECT log_partition, record_offset, collector, headway, gap, length, CASE WHEN headway < 0 THEN 'negative_headway' WHEN gap < 0 THEN 'negative_gap' WHEN length <= 0 THEN 'nonpositive_length' WHEN gap > headway THEN 'gap_exceeds_headway' END AS reason FROM log) WHERE reason IS NOT NULL
