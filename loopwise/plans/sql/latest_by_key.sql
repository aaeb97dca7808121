WITH labels AS (SELECT abrev, full_text FROM (SELECT abrev, full_text, row_number() OVER (PARTITION BY abrev ORDER BY ts DESC, id DESC) AS rn FROM class_rows WHERE abrev IS NOT NULL) WHERE rn = 1 AND full_text IS NOT NULL) SELECT abrev, full_text FROM labels
