SELECT regexp_replace(upper(address), '[^A-Z0-9]', '', 'g') AS address_key, left(zip, 5) AS zip5,
    count(DISTINCT party) AS party_count,
    count(DISTINCT party) FILTER (party[3] <> '') AS business_count,
    min(excldate_day) AS first_excldate, max(excldate_day) AS last_excldate
FROM listed
WHERE party IS NOT NULL AND address_key <> '' AND zip5 <> ''
GROUP BY address_key, zip5
HAVING party_count >= 3
