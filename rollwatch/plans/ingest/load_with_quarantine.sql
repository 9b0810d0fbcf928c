SELECT line_id, download_id,
    CASE WHEN names IS NULL THEN 'bad_header'
         WHEN fields IS NULL THEN 'bad_quoting'
         WHEN len(fields) < len(names) THEN 'too_few_fields'
         ELSE 'too_many_fields'
    END AS reason,
    CASE WHEN names IS NOT NULL THEN len(fields)::INT END AS field_count,
    line_text
FROM checked_lines JOIN headers USING (download_id)
WHERE succeeded AND NOT fits
