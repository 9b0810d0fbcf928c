WITH repeated AS (
    SELECT max(record_id) AS kept_record_id, file_name, count(*) AS row_count,
        list(DISTINCT details) AS versions
    FROM records
    GROUP BY file_name, listing
    HAVING count(*) > 1
)
SELECT kept_record_id, file_name, row_count, len(versions) AS version_count,
    (SELECT coalesce(list(field_name ORDER BY field_name), []) FROM detail_fields
     WHERE list_unique([version[place] FOR version IN versions]) > 1) AS differing_fields
FROM repeated
