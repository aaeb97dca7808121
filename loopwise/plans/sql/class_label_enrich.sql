WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), labels AS (SELECT abrev, full_text FROM (SELECT abrev, full_text, row_number() OVER (PARTITION BY abrev ORDER BY ts DESC, id DESC) AS rn FROM class_rows WHERE abrev IS NOT NULL) WHERE rn = 1 AND full_text IS NOT NULL) SELECT log_partition, record_offset, collector, ts, headway, gap, length, labels.full_text AS swiss10Class FROM log JOIN labels ON log.swiss10Class = labels.abrev
