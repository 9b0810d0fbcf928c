-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
WITH pairs AS (
    SELECT provider_id, record_id,
        string_split(upper(trim(p.lastname, ' ') || ' ' || trim(p.firstname, ' ')), '') AS enrolled,
        string_split(party[1] || ' ' || party[2], '') AS excluded,
        list_distinct(enrolled || excluded) AS alphabet
    FROM providers p JOIN listed ON p.dob = dob_day
    WHERE trim(p.lastname, ' ') <> '' AND trim(p.firstname, ' ') <> ''
      AND party[1] <> '' AND party[2] <> ''
)
SELECT provider_id, record_id,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN enrolled], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN excluded], '')
    )::INT AS edit_distance
FROM pairs
WHERE edit_distance <= 2
