SELECT claim_id, claim_role, npi, service_date, paid_amount, record_id, excldate_day AS excldate, ssa_num
FROM flagged_roles LEFT JOIN first_authorities USING (excltype)
QUALIFY row_number() OVER (PARTITION BY claim_id, claim_role ORDER BY excldate_day, record_id) = 1
