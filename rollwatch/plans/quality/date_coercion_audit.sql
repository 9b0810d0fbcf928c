SELECT file_name, column_name,
    CASE WHEN value = '' THEN 'blank'
         WHEN value = '00000000' THEN 'zeros'
         WHEN NOT regexp_full_match(value, '[0-9]{8}') THEN 'bad_format'
         WHEN try_cast(value AS INT) NOT BETWEEN 16770922 AND 22620411 THEN 'out_of_range'
         WHEN try_strptime(value, '%Y%m%d') IS NULL THEN 'impossible'
         ELSE 'ok'
    END AS outcome,
    count(*) AS value_count, count(DISTINCT value) AS distinct_count,
    min(value) AS least_value, max(value) AS greatest_value
FROM texts UNPIVOT (value FOR column_name IN (dob, excldate, reindate, waiverdate, wvrstate))
GROUP BY ALL
