WITH log AS (SELECT DISTINCT log_partition, record_offset, ts FROM traffic_records),
arrivals AS (
  SELECT log_partition, record_offset, any_value(epoch_ms(ts)) // 3600000 * 3600000 AS hour_ms, min(epoch_ms(arrived_at)) AS arrived_ms
  FROM log LEFT JOIN record_segments AS s USING (log_partition)
  WHERE record_offset BETWEEN first_offset AND last_offset
  GROUP BY ALL),
places AS (
  SELECT log_partition, record_offset, epoch_ms(ts) // 3600000 * 3600000 AS hour_ms, arrived_ms
  FROM log LEFT JOIN arrivals USING (log_partition, record_offset))
SELECT to_timestamp(hour_ms / 1000) AS hour_start, delay_minutes, count(*) AS records,
  count(*) FILTER (arrived_ms <= hour_ms + 3600000 + delay_minutes * 60000) AS arrived, arrived / records AS share
FROM places, (SELECT unnest([5, 15, 60, 240, 1440]) AS delay_minutes)
GROUP BY ALL
