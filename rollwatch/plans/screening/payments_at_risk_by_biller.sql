SELECT billing_npi, count(*) AS claim_count, sum(amount)::DECIMAL(22, 2) AS paid_total,
    count(*) FILTER (is_flagged) AS flagged_count,
    sum(if(is_flagged, amount, 0))::DECIMAL(22, 2) AS flagged_total,
    count(DISTINCT patient_id) FILTER (is_flagged) AS flagged_patients,
    rank() OVER (ORDER BY flagged_total DESC) AS risk_rank
FROM (SELECT coalesce(billing_npi, '') AS billing_npi, patient_id, coalesce(paid_amount, 0) AS amount,
          claim_id IN (SELECT claim_id FROM flagged_roles) AS is_flagged
      FROM unique_claims)
GROUP BY billing_npi
