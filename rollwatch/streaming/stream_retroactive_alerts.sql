SELECT claim_id, claim_role, npi, min(snapshot_date) AS published_on,
    (published_on - received_at::DATE)::INT AS days_unknown
FROM covered_roles
GROUP BY claim_id, claim_role, npi, received_at
HAVING days_unknown > 0
