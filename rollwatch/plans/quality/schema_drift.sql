WITH pairs AS (
    SELECT *, lag(download_id) OVER feed AS old_id, lag(names) OVER feed AS old_names
    FROM headers
    WHERE succeeded AND names IS NOT NULL
    WINDOW feed AS (PARTITION BY feed_prefix ORDER BY started_at, download_id)
),
placed AS (
    SELECT *, list_position(old_names, clean_name) AS old_position,
        list_position(names, clean_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(old_names || names)) AS clean_name
          FROM pairs WHERE old_id IS NOT NULL)
)
SELECT p.download_id, clean_name, feed_prefix,
    CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'dropped' ELSE 'moved'
    END AS change_kind,
    old_position, new_position,
    count(*) FILTER (fits AND fields[coalesce(new_position, old_position)] <> '') AS filled_count
FROM placed p
LEFT JOIN checked_lines l ON l.download_id = if(new_position IS NULL, old_id, p.download_id)
WHERE old_position IS DISTINCT FROM new_position
GROUP BY ALL
