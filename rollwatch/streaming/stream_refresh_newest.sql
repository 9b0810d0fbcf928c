SELECT record_id, lastname, firstname, busname, npi, dob_day AS dob, excltype,
    excldate_day AS excldate, ssa_num, snapshot_date::TIMESTAMP AS _input_file_date
FROM listed LEFT JOIN authorities USING (excltype)
