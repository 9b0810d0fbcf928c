WITH accepted AS (
    SELECT * FROM newest_headers
    WHERE NOT list_contains(names, '') AND list_unique(names) = len(names)
      AND list_has_all(names, ['excltype', 'dob', 'excldate', 'reindate', 'waiverdate', 'wvrstate'])
      AND download_id NOT IN (SELECT download_id FROM checked_lines WHERE NOT fits)
),
picked AS (
    SELECT feed_prefix, started_at,
        [fields[list_position(names, name)]
         FOR name IN ['lastname', 'firstname', 'busname', 'npi', 'excltype']] AS words,
        [CASE WHEN regexp_full_match(value, '[0-9]{8}') AND value BETWEEN '16770922' AND '22620411'
              THEN try_strptime(value, '%Y%m%d')::DATE END
         FOR value IN [fields[list_position(names, name)]
                       FOR name IN ['dob', 'excldate', 'reindate', 'waiverdate', 'wvrstate']]] AS dates
    FROM accepted JOIN checked_lines USING (download_id)
)
SELECT feed_prefix, words[1] AS lastname, words[2] AS firstname, words[3] AS busname,
    words[4] AS npi, dates[1] AS dob, words[5] AS excltype, dates[2] AS excldate,
    dates[3] AS reindate, dates[4] AS waiverdate, dates[5] AS wvrstate, ssa_num,
    started_at::DATE::TIMESTAMP AS _input_file_date
FROM picked LEFT JOIN authorities a ON a.excltype = words[5]
