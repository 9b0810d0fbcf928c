WITH daily AS (
    SELECT *, started_at::DATE AS snapshot_date FROM headers WHERE succeeded
    QUALIFY row_number() OVER (
        PARTITION BY feed_prefix, started_at::DATE ORDER BY started_at DESC, download_id DESC) = 1
)
SELECT feed_prefix, snapshot_date,
    row_number() OVER (PARTITION BY download_id ORDER BY line_id) AS record_no,
    list_sort(names) AS column_names,
    list_select(fields, list_grade_up(names)) AS field_values
FROM daily JOIN checked_lines USING (download_id)
WHERE list_contains(names, 'excltype') AND NOT list_contains(names, '')
  AND list_unique(names) = len(names)
QUALIFY bool_and(fits) OVER (PARTITION BY download_id)
