WITH relations AS (
    SELECT npi, claim_role, patient_id, min(service_date) AS first_served, sum(paid_amount) AS paid
    FROM claim_roles
    WHERE patient_id IS NOT NULL AND service_date IS NOT NULL
      AND regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000'
    GROUP BY npi, claim_role, patient_id
),
contacts AS (
    SELECT npi AS excluded_npi, claim_role, patient_id, excldate, first_served < excldate AS is_patient
    FROM relations
    JOIN (SELECT usable_npi AS npi, min(excldate_day) AS excldate FROM listed GROUP BY 1) USING (npi)
    WHERE excldate IS NOT NULL
),
taken AS (
    SELECT excluded_npi, claim_role, npi AS successor_npi, count(*) AS patients, sum(paid) AS paid
    FROM contacts JOIN relations USING (claim_role, patient_id)
    WHERE is_patient AND npi <> excluded_npi AND first_served >= excldate
    GROUP BY ALL
)
SELECT excluded_npi, claim_role, successor_npi, excldate, patient_count,
    coalesce(patients, 0) AS taken_count, coalesce(paid, 0)::DECIMAL(22, 2) AS taken_paid
FROM (SELECT excluded_npi, claim_role, excldate, count(*) FILTER (is_patient) AS patient_count
      FROM contacts GROUP BY ALL)
LEFT JOIN taken USING (excluded_npi, claim_role)
