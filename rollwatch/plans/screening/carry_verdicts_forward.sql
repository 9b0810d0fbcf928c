WITH standing AS (
    SELECT review_id, provider_id, is_match, listing, details,
        count(*) OVER alert AS review_count,
        count(DISTINCT is_match) OVER alert AS verdict_count
    FROM match_reviews JOIN records USING (record_id)
    WINDOW alert AS (PARTITION BY provider_id, listing)
    QUALIFY row_number() OVER (alert ORDER BY is_match IS NULL, raised_at DESC, review_id DESC) = 1
)
SELECT review_id, provider_id, is_match, review_count, record_id AS current_record_id,
    CASE WHEN record_id IS NULL THEN 'delisted'
         WHEN is_match IS NULL THEN 'undecided'
         WHEN verdict_count = 2 THEN 'disputed'
         WHEN standing.details <> newest.details THEN 'recheck'
         WHEN is_match THEN 'confirmed'
         ELSE 'cleared'
    END AS status
FROM standing LEFT JOIN (SELECT * FROM listings WHERE age = 0) newest USING (listing)
