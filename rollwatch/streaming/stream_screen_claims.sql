SELECT claim_id, list(DISTINCT claim_role ORDER BY claim_role) AS claim_roles, received_at, paid_amount
FROM flagged_roles
GROUP BY ALL
