WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records) SELECT collector, headway, gap, length FROM log WHERE swiss10Class = 'SWISS10_PW'
