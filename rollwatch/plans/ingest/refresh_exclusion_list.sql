SELECT lastname, firstname, midname, busname, category, specialty, upin, npi, dob_day AS dob,
    address, city, statecode, zip, excltype, excldate_day AS excldate, reindate_day AS reindate,
    waiverdate_day AS waiverdate, wvrstate_day AS wvrstate, ssa_num, "42_usc_num",
    excl_description, snapshot_date::TIMESTAMP AS _input_file_date
FROM listed LEFT JOIN authorities USING (excltype)
