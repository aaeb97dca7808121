WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT * FROM log WHERE 'traffic-' || swiss10Class = 'traffic-SWISS10_PW'
