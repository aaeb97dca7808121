SELECT * FROM (SELECT id, ts, abrev IS NULL AS null_code, coalesce(abrev <> trim(abrev, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), false) AS padded_code, coalesce(abrev <> upper(abrev), false) AS lower_code, full_text IS NULL AS null_label, coalesce(full_text <> trim(full_text, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), false) AS padded_label, coalesce(full_text <> nfc_normalize(full_text), false) AS non_nfc_label FROM class_rows) WHERE null_code OR padded_code OR lower_code OR null_label OR padded_label OR non_nfc_label
