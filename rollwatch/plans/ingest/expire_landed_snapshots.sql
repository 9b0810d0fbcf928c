SELECT entry_name, feed_prefix, snapshot_date, all_bytes AS size_bytes,
    CASE WHEN snapshot_date IS NULL THEN 'undated'
         WHEN row_number() OVER in_feed = 1 THEN 'newest'
         WHEN first(snapshot_date) OVER in_feed - snapshot_date <= 30 THEN 'recent'
         WHEN entries.size_bytes <> 0 AND row_number() OVER in_month = 1 THEN 'monthly'
         ELSE 'expired'
    END AS verdict
FROM entries JOIN (
    SELECT split_part(file_path, '/', 1) AS entry_name, sum(size_bytes)::BIGINT AS all_bytes
    FROM landing_files
    GROUP BY entry_name
) USING (entry_name)
WINDOW in_feed AS (PARTITION BY feed_prefix ORDER BY snapshot_date DESC NULLS LAST, entry_name DESC),
    in_month AS (
        PARTITION BY feed_prefix, year(snapshot_date), month(snapshot_date), entries.size_bytes <> 0
        ORDER BY snapshot_date DESC, entry_name DESC)
