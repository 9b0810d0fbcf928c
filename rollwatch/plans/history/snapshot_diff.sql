SELECT listing[1] AS lastname, listing[2] AS firstname, listing[3] AS midname,
    listing[4] AS busname, listing[5] AS dob, listing[6] AS excltype, listing[7] AS excldate,
    CASE WHEN o.record_id IS NULL THEN 'added' WHEN n.record_id IS NULL THEN 'removed'
         ELSE 'changed'
    END AS change_kind,
    o.record_id AS old_record_id, n.record_id AS new_record_id,
    (SELECT coalesce(list(field_name ORDER BY field_name), []) FROM detail_fields
     WHERE o.details[place] <> n.details[place]) AS changed_fields
FROM (SELECT * FROM listings WHERE age = 1) o
FULL JOIN (SELECT * FROM listings WHERE age = 0) n USING (listing)
WHERE o.details IS DISTINCT FROM n.details
