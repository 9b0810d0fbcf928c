SELECT excltype, count(*) AS row_count, count(DISTINCT file_name) AS file_count,
    (SELECT min(a.excltype) FROM authorities a
     WHERE lower(a.excltype) = lower(regexp_replace(t.excltype, '[^A-Za-z0-9]', '', 'g'))) AS near_key
FROM texts t
WHERE excltype NOT IN (SELECT excltype FROM authorities)
GROUP BY excltype
