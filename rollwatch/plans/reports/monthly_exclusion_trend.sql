WITH started AS (
    SELECT record_id, excltype, date_trunc('month', excldate_day)::DATE AS month_start
    FROM listed
    WHERE excldate_day IS NOT NULL
),
grid AS (
    SELECT excltype,
        unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                FROM started))::DATE AS month_start
    FROM (SELECT DISTINCT excltype FROM started)
)
SELECT excltype, month_start, count(record_id) AS record_count,
    (sum(count(record_id)) OVER (code ROWS 11 PRECEDING))::BIGINT AS trailing_year_count,
    (sum(count(record_id)) OVER code)::BIGINT AS running_count,
    lag(count(record_id), 12) OVER code AS year_ago_count
FROM grid LEFT JOIN started USING (excltype, month_start)
GROUP BY excltype, month_start
WINDOW code AS (PARTITION BY excltype ORDER BY month_start)
