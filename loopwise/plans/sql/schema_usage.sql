WITH f AS (SELECT DISTINCT topic, log_partition, record_offset, record_key, value, ts FROM avro_frames) SELECT topic, CASE WHEN octet_length(value) >= 5 THEN CAST(CASE WHEN ('0x' || substr(hex(value), 3, 8))::BIGINT >= 2147483648 THEN ('0x' || substr(hex(value), 3, 8))::BIGINT - 4294967296 ELSE ('0x' || substr(hex(value), 3, 8))::BIGINT END AS INTEGER) END AS schema_id, count(*) AS n, max(ts) AS last_ts FROM f GROUP BY ALL
