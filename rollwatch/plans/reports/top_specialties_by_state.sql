SELECT statecode, category, specialty, count(DISTINCT party) AS party_count,
    (rank() OVER (PARTITION BY statecode ORDER BY count(DISTINCT party) DESC))::INT AS state_rank,
    party_count / sum(party_count) OVER (PARTITION BY statecode) AS state_share
FROM (SELECT party, upper(trim(COLUMNS(['statecode', 'category', 'specialty']), ' ')) FROM listed)
WHERE party IS NOT NULL AND statecode <> '' AND specialty <> ''
GROUP BY statecode, category, specialty
QUALIFY state_rank <= 5
