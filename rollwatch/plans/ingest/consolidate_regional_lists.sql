WITH kept AS (
    SELECT feed_prefix, fields[list_position(names, 'npi')] AS npi,
        fields[list_position(names, 'excldate')] AS excldate
    FROM newest_headers JOIN checked_lines USING (download_id)
    WHERE fits AND len([name FOR name IN names IF name = 'npi']) = 1
)
SELECT npi, list(DISTINCT feed_prefix ORDER BY feed_prefix) AS feed_prefixes,
    count(*) AS record_count,
    min(try_strptime(excldate, '%Y%m%d')::DATE) FILTER (
        regexp_full_match(excldate, '[0-9]{8}') AND excldate BETWEEN '16770922' AND '22620411'
    ) AS first_excldate,
    npi IN (SELECT npi FROM listed) AS on_national_list
FROM kept
WHERE regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000'
GROUP BY npi
