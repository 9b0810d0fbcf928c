WITH checked AS (
    SELECT record_id,
        party IS NULL AS no_name,
        excldate_day IS NULL AS no_excldate,
        dob_day > excldate_day AS born_after_exclusion,
        reindate_day < excldate_day AS reinstated_before_exclusion,
        waiverdate_day < excldate_day AS waived_before_exclusion,
        NOT regexp_full_match(npi, '([0-9]{10})?') AS npi_format,
        list_sum([product // 10 + product % 10 FOR product IN [
            ('80840' || usable_npi)[place]::INT * (2 - place % 2) FOR place IN range(1, 16)
        ]]) % 10 <> 0 AS npi_check_digit
    FROM listed
)
SELECT record_id, rule_name
FROM checked UNPIVOT (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE (record_id))))
WHERE is_broken
