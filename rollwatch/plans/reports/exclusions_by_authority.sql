SELECT excltype, ssa_num, excl_description, count(record_id) AS record_count,
    count(*) FILTER (trim(busname, ' ') <> '') AS business_count,
    min(excldate_day) AS first_excldate, max(excldate_day) AS last_excldate
FROM listed FULL JOIN first_authorities USING (excltype)
GROUP BY ALL
