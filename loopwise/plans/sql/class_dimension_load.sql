WITH src AS (SELECT id, abrev, full_text FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts) AS rn FROM class_rows) WHERE rn = 1) SELECT id, abrev, full_text, (SELECT max(id) FROM src) AS next_after FROM src
