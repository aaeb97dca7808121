WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), pw AS (SELECT *, epoch_ms(ts) AS t FROM log WHERE swiss10Class = 'SWISS10_PW') SELECT collector, avg(headway) AS average_headway, avg(gap) AS average_gap, avg(length) AS average_length FROM pw GROUP BY collector
