SELECT statecode, category, excl_year, count(*) AS record_count, count(DISTINCT party) AS party_count
FROM (SELECT upper(trim(statecode, ' ')) AS statecode, upper(trim(category, ' ')) AS category,
          coalesce(year(excldate_day), 0)::INT AS excl_year, party
      FROM listed)
GROUP BY CUBE (statecode, category, excl_year)
HAVING count(*) > 0
