SELECT provider_id, if(min(age) = 0, 'new_hit', 'cleared') AS alert, min(record_id) AS record_id
FROM provider_hits
WHERE age <= 1
GROUP BY provider_id
HAVING min(age) = max(age)
