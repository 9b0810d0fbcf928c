SELECT provider_id, first(record_id ORDER BY excldate_day DESC, record_id) AS record_id,
    min(enrolled_on - excldate_day)::INT AS days_after, count(DISTINCT party[3]) AS predecessor_count
FROM providers p JOIN listed l
    ON regexp_replace(upper(p.address), '[^A-Z0-9]', '', 'g')
        = nullif(regexp_replace(upper(l.address), '[^A-Z0-9]', '', 'g'), '')
    AND left(p.zip, 5) = nullif(left(l.zip, 5), '')
WHERE party[3] <> '' AND upper(trim(p.busname, ' ')) NOT IN ('', party[3])
  AND enrolled_on - excldate_day BETWEEN 0 AND 365
GROUP BY provider_id
