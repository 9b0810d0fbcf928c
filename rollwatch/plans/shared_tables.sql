-- DuckDB common table expressions that the statements beside the queries build on.
WITH texts AS (
    SELECT record_id, file_name, coalesce(COLUMNS(* EXCLUDE (record_id, file_name)), '')
    FROM feed_records
),
-- Every record, with <field>_day for each date field and the date of a national feed file.
records AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^(dob|.*date|wvrstate)$'), '[0-9]{8}')
              AND COLUMNS('^(dob|.*date|wvrstate)$') BETWEEN '16770922' AND '22620411'
             THEN try_strptime(COLUMNS('^(dob|.*date|wvrstate)$'), '%Y%m%d')::DATE
        END AS '\1_day',
        CASE WHEN regexp_full_match(npi, '[0-9]{10}') AND npi <> '0000000000' THEN npi
        END AS usable_npi,
        CASE WHEN regexp_full_match(file_name, '(?s)feed.*[0-9]{8}\.csv')
              AND file_name[-12:-9] <> '0000'
             THEN try_strptime(file_name[-12:-5], '%Y%m%d')::DATE
        END AS snapshot_date,
        [lastname, firstname, midname, busname, dob, excltype, excldate] AS listing,
        [address, category, city, npi, reindate, specialty, statecode, upin, waiverdate,
         wvrstate, zip] AS details,
        CASE WHEN trim(lastname || busname, ' ') <> ''
             THEN [upper(trim(part, ' ')) FOR part IN [lastname, firstname, busname, dob]]
        END AS party
    FROM texts
),
detail_fields AS (
    SELECT unnest(names) AS field_name, generate_subscripts(names, 1) AS place
    FROM (SELECT ['address', 'category', 'city', 'npi', 'reindate', 'specialty', 'statecode',
                  'upin', 'waiverdate', 'wvrstate', 'zip'] AS names)
),
snapshots AS (
    SELECT snapshot_date, max(file_name) AS file_name,
        lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
        lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
        count(*) OVER (ORDER BY snapshot_date DESC) - 1 AS age
    FROM records
    WHERE snapshot_date IS NOT NULL
    GROUP BY snapshot_date
),
snapshot_rows AS (
    SELECT * FROM records JOIN snapshots USING (file_name, snapshot_date)
),
listed AS (
    SELECT * FROM snapshot_rows WHERE age = 0
),
listings AS (
    SELECT * FROM snapshot_rows
    QUALIFY record_id = max(record_id) OVER (PARTITION BY snapshot_date, listing)
),
authority_lines AS (
    SELECT edition, age, line_no, fields[1] AS ssa_num, fields[2] AS "42_usc_num",
        fields[3] AS excl_description, regexp_replace(fields[1], '[^A-Za-z0-9]', '', 'g') AS excltype
    FROM (
        SELECT edition, age, string_split(unnest(lines), chr(9)) AS fields,
            generate_subscripts(lines, 1) AS line_no
        FROM (SELECT edition, string_split(body, chr(10)) AS lines,
                  count(*) OVER (ORDER BY edition DESC) - 1 AS age
              FROM authority_texts)
    )
),
authorities AS (
    SELECT * EXCLUDE (edition, age) FROM authority_lines WHERE age = 0
),
first_authorities AS (
    SELECT * FROM authorities QUALIFY line_no = min(line_no) OVER (PARTITION BY excltype)
),
-- Header lines (line_id is null) and record lines; fields is null if empty or misquoted.
csv_lines AS (
    SELECT *,
        CASE WHEN line_text <> ''
              AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
             THEN [CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"')
                        ELSE rtrim(field, ',') END
                   FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
        END AS fields
    FROM (SELECT line_id, download_id, line_text FROM download_lines
          UNION ALL
          SELECT NULL, download_id, header_line FROM downloads)
),
headers AS (
    SELECT downloads.*, coalesce(completed AND http_status < 400, false) AS succeeded,
        fields AS raw_names,
        [regexp_replace(replace(lower(name), ' ', '_'), '[^\pL\pN_]', '', 'g')
         FOR name IN fields] AS names
    FROM downloads JOIN csv_lines USING (download_id)
    WHERE line_id IS NULL
),
newest_headers AS (
    SELECT * FROM headers WHERE succeeded
    QUALIFY row_number() OVER (PARTITION BY feed_prefix ORDER BY started_at DESC, download_id DESC) = 1
),
checked_lines AS (
    SELECT csv_lines.*, coalesce(len(fields) = len(names), false) AS fits
    FROM csv_lines LEFT JOIN headers USING (download_id)
    WHERE line_id IS NOT NULL AND line_text <> ''
),
entries AS (
    SELECT entry_name, split_part(entry_name, '_', 1) AS feed_prefix,
        CASE WHEN regexp_full_match(entry_name, '(?s).*[0-9]{8}\.csv')
              AND entry_name[-12:-9] <> '0000'
             THEN try_strptime(entry_name[-12:-5], '%Y%m%d')::DATE
        END AS snapshot_date,
        count(*) FILTER (is_data) AS file_count,
        coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS size_bytes,
        max(modified_at) FILTER (is_data) AS modified_at
    FROM (SELECT *, string_split(file_path, '/') AS steps, steps[1] AS entry_name,
              len(steps) = 1 OR left(steps[-1], 1) NOT IN ('_', '.') AS is_data
          FROM landing_files)
    GROUP BY entry_name
),
unique_claims AS (
    SELECT DISTINCT * FROM claims
),
claim_roles AS (
    SELECT *, unnest(['billing', 'ordering', 'rendering']) AS claim_role,
        unnest([billing_npi, ordering_npi, rendering_npi]) AS npi
    FROM unique_claims
),
-- Every pair of a claim's role and a national feed record that excludes it on the service date.
covered_roles AS (
    SELECT c.*, r.record_id, r.file_name, r.snapshot_date, r.excldate_day, r.excltype
    FROM claim_roles c JOIN records r ON c.npi = r.usable_npi
    WHERE r.snapshot_date IS NOT NULL AND r.excldate_day <= c.service_date
      AND coalesce(r.reindate_day > c.service_date, true)
),
flagged_roles AS (
    SELECT * FROM covered_roles WHERE file_name = (SELECT file_name FROM snapshots WHERE age = 0)
),
-- Every pair of a provider and a snapshot's record that name the same party, once per rule.
provider_hits AS (
    SELECT provider_id, 1 AS rule_no, r.* FROM providers p JOIN snapshot_rows r ON p.npi = usable_npi
    UNION ALL
    SELECT provider_id, 2, r.* FROM providers p JOIN snapshot_rows r
        ON upper(trim(p.lastname, ' ')) = nullif(party[1], '')
        AND upper(trim(p.firstname, ' ')) = nullif(party[2], '') AND p.dob = dob_day
    UNION ALL
    SELECT provider_id, 3, r.* FROM providers p JOIN snapshot_rows r
        ON upper(trim(p.busname, ' ')) = nullif(party[3], '')
        AND upper(trim(p.statecode, ' ')) = nullif(upper(trim(r.statecode, ' ')), '')
)
