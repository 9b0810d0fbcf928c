SELECT claim_id, claim_role, c.npi, service_date, paid_amount, provider_id, record_id,
    excldate_day AS excldate
FROM provider_hits h
JOIN providers p USING (provider_id)
JOIN claim_roles c ON c.npi = p.npi
WHERE age = 0 AND rule_no = 2 AND usable_npi IS NULL
  AND regexp_full_match(p.npi, '[0-9]{10}') AND p.npi <> '0000000000'
  AND excldate_day <= service_date AND coalesce(reindate_day > service_date, true)
QUALIFY row_number() OVER (
    PARTITION BY claim_id, claim_role ORDER BY excldate_day, record_id, provider_id) = 1
