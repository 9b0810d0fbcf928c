WITH received AS (
    SELECT claim_id, snapshot_date, file_name
    FROM unique_claims ASOF LEFT JOIN snapshots ON received_at::DATE >= snapshot_date
)
SELECT claim_id, r.snapshot_date,
    bool_or(c.file_name IS NOT DISTINCT FROM r.file_name) AS flagged_then,
    bool_or(c.file_name IN (SELECT file_name FROM snapshots WHERE age = 0)) AS flagged_now,
    paid_amount
FROM covered_roles c JOIN received r USING (claim_id)
GROUP BY claim_id, r.snapshot_date, paid_amount
HAVING flagged_then OR flagged_now
