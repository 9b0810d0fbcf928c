WITH named AS (
    SELECT download_id, generate_subscripts(names, 1)::INT AS column_no,
        unnest(raw_names) AS raw_name, unnest(names) AS clean_name
    FROM headers
)
SELECT *,
    CASE WHEN clean_name = '' THEN 'empty'
         WHEN count(*) OVER (PARTITION BY download_id, clean_name) > 1 THEN 'collision'
    END AS problem
FROM named
