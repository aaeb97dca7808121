SELECT abrev, id, ts AS valid_from, lead(ts) OVER (PARTITION BY abrev ORDER BY ts, id) AS valid_to, full_text AS label FROM class_rows WHERE abrev IS NOT NULL
