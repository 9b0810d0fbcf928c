SELECT snapshot_date::TIMESTAMP AS _input_file_date, excltype, count(*) AS row_count,
    count(line_no) AS matched_count, count(excldate_day) AS dated_count,
    min(excldate_day) AS first_excldate, max(excldate_day) AS last_excldate
FROM snapshot_rows LEFT JOIN authorities USING (excltype)
GROUP BY ALL
