SELECT lastname, firstname, busname, npi, excltype, ssa_num, excldate_day AS excldate,
    waiverdate_day AS waiverdate, wvrstate, (waiverdate_day - excldate_day)::INT AS days_to_waiver,
    snapshot_date::TIMESTAMP AS _input_file_date
FROM listed LEFT JOIN authorities USING (excltype)
WHERE waiverdate_day IS NOT NULL OR wvrstate <> ''
