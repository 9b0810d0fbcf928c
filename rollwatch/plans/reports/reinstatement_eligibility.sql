SELECT record_id, excltype, excldate_day AS excldate,
    try_cast(regexp_extract(lower(excl_description), ': ([0-9][0-9]?) year', 1) AS INT) AS term_years,
    (excldate_day + to_years(term_years))::DATE AS eligible_on,
    CASE WHEN line_no IS NULL THEN 'unknown_basis'
         WHEN contains(lower(excl_description), 'permanent') THEN 'permanent'
         WHEN term_years IS NULL THEN 'no_fixed_term'
         WHEN excldate_day IS NULL THEN 'no_start'
         WHEN eligible_on <= snapshot_date THEN 'served'
         ELSE 'serving'
    END AS status
FROM listed LEFT JOIN first_authorities USING (excltype)
