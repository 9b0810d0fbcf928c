WITH editions AS (
    SELECT age, excltype, excl_description, [ssa_num, "42_usc_num", excl_description] AS basis
    FROM authority_lines
    QUALIFY line_no = min(line_no) OVER (PARTITION BY edition, excltype)
)
SELECT record_id, l.excltype,
    CASE WHEN o.basis IS NULL THEN 'gained' WHEN n.basis IS NULL THEN 'lost' ELSE 'reworded'
    END AS change_kind,
    o.excl_description AS old_description, n.excl_description AS new_description
FROM listed l
LEFT JOIN (SELECT * FROM editions WHERE age = 1) o ON o.excltype = l.excltype
LEFT JOIN (SELECT * FROM editions WHERE age = 0) n ON n.excltype = l.excltype
WHERE o.basis IS DISTINCT FROM n.basis
