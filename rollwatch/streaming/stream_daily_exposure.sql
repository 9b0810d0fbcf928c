SELECT received_at::DATE AS received_day, count(*) AS claim_count,
    sum(amount)::DECIMAL(22, 2) AS paid_total, count(*) FILTER (is_flagged) AS flagged_count,
    sum(if(is_flagged, amount, 0))::DECIMAL(22, 2) AS flagged_total
FROM (SELECT received_at, coalesce(paid_amount, 0) AS amount,
          claim_id IN (SELECT claim_id FROM flagged_roles) AS is_flagged
      FROM unique_claims)
GROUP BY received_day
