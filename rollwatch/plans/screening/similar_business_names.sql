WITH names AS (
    SELECT side, regexp_replace(upper(busname), '[^A-Z0-9]', '', 'g') AS name, count(*) AS uses
    FROM (SELECT 'provider' AS side, busname FROM providers UNION ALL SELECT 'listed', busname FROM listed)
    GROUP BY ALL
),
grams AS (
    SELECT side, name, uses, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM (SELECT *, list_distinct([name[i:i + 2] FOR i IN range(1, length(name) - 1)]) AS trigrams
          FROM names)
)
SELECT p.name AS provider_name, l.name AS listed_name,
    count(*) / (p.size + l.size - count(*)) AS similarity,
    p.uses AS provider_count, l.uses AS record_count
FROM grams p JOIN grams l ON p.trigram = l.trigram AND p.side = 'provider' AND l.side = 'listed'
GROUP BY p.name, l.name, p.size, l.size, p.uses, l.uses
HAVING 10 * count(*) >= 7 * (p.size + l.size - count(*))
