SELECT l.record_id, field_name, l.snapshot_date AS changed_on, p.snapshot_date AS previous_date,
    p.record_id AS previous_record_id, p.details[place] AS old_value, l.details[place] AS new_value
FROM listings l
ASOF JOIN listings p ON l.listing = p.listing AND l.snapshot_date > p.snapshot_date
JOIN detail_fields ON p.details[place] <> l.details[place]
