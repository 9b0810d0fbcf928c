SELECT download_id,
    CASE WHEN feed_prefix IS NULL THEN 'unknown_download'
         WHEN line_text = '' THEN 'empty'
         WHEN names IS NULL THEN 'bad_header'
         WHEN fields IS NULL THEN 'bad_quoting'
         WHEN len(fields) <> len(names) THEN 'wrong_field_count'
         ELSE 'ok'
    END AS outcome,
    count(*) AS line_count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM csv_lines LEFT JOIN headers USING (download_id)
WHERE line_id IS NOT NULL
GROUP BY ALL
