SELECT patient_id, npi, count(*) AS claim_count, min(service_date) AS first_service,
    max(service_date) AS last_service, coalesce(sum(paid_amount), 0)::DECIMAL(22, 2) AS paid_total
FROM (SELECT DISTINCT ON (claim_id, npi) * FROM flagged_roles)
WHERE patient_id IS NOT NULL
GROUP BY patient_id, npi
