SELECT claim_id, claim_role, f.npi, service_date, paid_amount, service_state, paying_program,
    record_id, f.excldate_day AS excldate
FROM flagged_roles f
JOIN records USING (record_id)
LEFT JOIN claim_details USING (claim_id)
WHERE NOT coalesce(
    waiverdate_day <= service_date
    AND nullif(upper(trim(wvrstate, ' ')), '') = upper(trim(service_state, ' ')), false)
QUALIFY row_number() OVER (PARTITION BY claim_id, claim_role ORDER BY f.excldate_day, record_id) = 1
