SELECT download_id, feed_prefix,
    (SELECT count(*) FROM checked_lines l WHERE l.download_id = h.download_id) AS record_count,
    (SELECT count(*) FROM checked_lines l WHERE l.download_id = h.download_id AND NOT fits)
        AS malformed_count,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN NOT completed THEN 'incomplete'
         WHEN coalesce(header_line, '') = '' THEN 'empty_file'
         WHEN names IS NULL OR list_contains(names, '') OR list_unique(names) < len(names)
             THEN 'bad_header'
         WHEN NOT list_has_all(
             names, ['excltype', 'dob', 'excldate', 'reindate', 'waiverdate', 'wvrstate'])
             THEN 'missing_column'
         WHEN download_id IN (SELECT download_id FROM checked_lines WHERE NOT fits)
             THEN 'malformed_records'
         ELSE 'ok'
    END AS verdict
FROM headers h
