WITH log AS (SELECT DISTINCT log_partition, record_offset, collector, ts, headway, gap, length, swiss10Class FROM traffic_records), h AS (SELECT abrev, id, ts AS valid_from, lead(ts) OVER (PARTITION BY abrev ORDER BY ts, id) AS valid_to, full_text AS label FROM class_rows WHERE abrev IS NOT NULL) SELECT log_partition, record_offset, collector, ts, headway, gap, length, h.label AS swiss10Class FROM log JOIN h ON log.swiss10Class = h.abrev AND log.ts >= h.valid_from AND (h.valid_to IS NULL OR log.ts < h.valid_to) WHERE h.label IS NOT NULL
