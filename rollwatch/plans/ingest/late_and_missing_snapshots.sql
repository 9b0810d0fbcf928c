WITH landed AS (
    SELECT feed_prefix, snapshot_date, max(modified_at) AS landed_at,
        (snapshot_date - lag(snapshot_date) OVER (PARTITION BY feed_prefix ORDER BY snapshot_date))::INT
            AS gap_days
    FROM entries
    WHERE snapshot_date IS NOT NULL AND file_count > 0
    GROUP BY feed_prefix, snapshot_date
),
usual AS (
    SELECT feed_prefix, gap_days AS usual_gap
    FROM landed
    WHERE gap_days IS NOT NULL
    GROUP BY feed_prefix, gap_days
    QUALIFY row_number() OVER (PARTITION BY feed_prefix ORDER BY count(*) DESC, gap_days) = 1
)
SELECT l.*, usual_gap, coalesce(gap_days > usual_gap, false) AS after_gap,
    EXISTS (SELECT 1 FROM landed later
            WHERE later.feed_prefix = l.feed_prefix AND later.snapshot_date > l.snapshot_date
              AND later.landed_at < l.landed_at) AS is_late
FROM landed l LEFT JOIN usual USING (feed_prefix)
