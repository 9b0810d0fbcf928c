WITH candidates AS (
    SELECT file_name, snapshot_date,
        (SELECT count(*) FROM feed_records r WHERE r.file_name = named.file_name) AS row_count,
        dense_rank() OVER (ORDER BY snapshot_date) AS date_no
    FROM (SELECT file_name, snapshot_date FROM records
          UNION
          SELECT entry_name, snapshot_date FROM entries WHERE starts_with(entry_name, 'feed')) named
    WHERE snapshot_date IS NOT NULL
),
compared AS (
    SELECT file_name, snapshot_date, row_count,
        (SELECT max(row_count) FROM candidates earlier
         WHERE c.date_no - earlier.date_no BETWEEN 1 AND 3) AS baseline_count
    FROM candidates c
)
SELECT *,
    CASE WHEN row_count = 0 THEN 'empty' WHEN 10 * row_count < 9 * baseline_count THEN 'shrunk'
         ELSE 'ok'
    END AS verdict
FROM compared
