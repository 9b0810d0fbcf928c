WITH copies AS (
    SELECT snapshot_date, next_date, count(*) AS copies,
        struct_pack(lastname, firstname, midname, busname, category, specialty, upin, npi, dob,
            address, city, statecode, zip, excltype, excldate, reindate, waiverdate, wvrstate) AS fields
    FROM snapshot_rows
    GROUP BY ALL
)
SELECT snapshot_date, unnest(fields), coalesce(n.copies, 0) - coalesce(o.copies, 0) AS copies_change
FROM copies n
FULL JOIN (SELECT next_date AS snapshot_date, fields, copies FROM copies WHERE next_date IS NOT NULL) o
    USING (snapshot_date, fields)
WHERE n.copies IS DISTINCT FROM o.copies
