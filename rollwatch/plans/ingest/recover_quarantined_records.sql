-- Reads each line from quote to comma. The state is where the reader stands: at the start of a
-- field, in plain text, in a quoted part, or just behind a quote in such a part.
WITH RECURSIVE set_aside AS MATERIALIZED (
    SELECT line_id, download_id, line_text, len(names) AS wanted,
        regexp_extract_all(line_text, '[",]|[^",]+') AS tokens
    FROM checked_lines JOIN headers USING (download_id)
    WHERE succeeded AND names IS NOT NULL AND NOT fits
),
reader(line_id, place, state, done, field) AS (
    SELECT line_id, 1, 'start', []::VARCHAR[], '' FROM set_aside
    UNION ALL
    SELECT line_id, place + 1,
        CASE WHEN ends_field THEN 'start'
             WHEN state = 'quoted' THEN if(token = '"', 'behind', 'quoted')
             WHEN state <> 'plain' AND token = '"' THEN 'quoted'
             ELSE 'plain'
        END,
        if(ends_field, list_append(done, field), done),
        CASE WHEN ends_field THEN ''
             WHEN token = '"' AND state IN ('start', 'quoted') THEN field
             ELSE field || token
        END
    FROM (SELECT *, tokens[place] AS token, token = ',' AND state <> 'quoted' AS ends_field
          FROM reader JOIN set_aside USING (line_id)
          WHERE place <= len(tokens))
)
SELECT line_id, download_id,
    CASE WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
         WHEN state = 'quoted' THEN 'unclosed'
         WHEN len(done) + 1 > wanted THEN 'too_long'
         WHEN len(done) + 1 < wanted THEN 'padded'
         ELSE 'complete'
    END AS outcome,
    CASE WHEN outcome NOT IN ('blank', 'unclosed')
         THEN list_resize(list_append(done, field), greatest(wanted, len(done) + 1), '')
    END AS field_values
FROM reader JOIN set_aside USING (line_id)
WHERE place > len(tokens)
