SELECT id, ts, abrev AS code, full_text AS label FROM class_rows WHERE abrev IS NOT NULL
