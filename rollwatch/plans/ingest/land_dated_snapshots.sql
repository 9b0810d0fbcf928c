WITH winners AS (
    SELECT feed_prefix || '_' || strftime(started_at, '%Y%m%d') || '.csv' AS file_name,
        started_at::DATE AS snapshot_date, download_id, header_line,
        count(*) OVER (PARTITION BY file_name) - 1 AS replaced
    FROM headers
    WHERE succeeded
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY started_at DESC, download_id DESC) = 1
)
SELECT file_name, snapshot_date, w.download_id, count(line_id) AS line_count,
    coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS byte_count, replaced
FROM winners w
LEFT JOIN download_lines l ON l.download_id = w.download_id AND header_line IS NOT NULL
GROUP BY ALL
