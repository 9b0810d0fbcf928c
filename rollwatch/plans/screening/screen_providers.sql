SELECT provider_id, ['npi', 'name_dob', 'business'][rule_no] AS match_rule,
    count(*) OVER (PARTITION BY provider_id, rule_no) AS match_count, record_id, excltype,
    excldate_day AS excldate
FROM provider_hits
WHERE age = 0
QUALIFY row_number() OVER (
    PARTITION BY provider_id ORDER BY rule_no, excldate_day NULLS LAST, record_id) = 1
