WITH cells AS (
    SELECT file_name, column_name, value,
        count(*) OVER (PARTITION BY file_name, column_name, value) AS uses
    FROM feed_records
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (record_id, file_name))))
)
SELECT file_name, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (value = '') AS blank_count,
    count(*) FILTER (value <> trim(value, ' ')) AS padded_count,
    count(DISTINCT value) FILTER (value <> '') AS distinct_count,
    coalesce(max(length(value)), 0)::INT AS max_length,
    first(value ORDER BY uses DESC, value) FILTER (value <> '') AS top_value,
    coalesce(max(uses) FILTER (value <> ''), 0) AS top_count
FROM cells
GROUP BY ALL
