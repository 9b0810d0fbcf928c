SELECT line_id, download_id, fields AS field_values FROM checked_lines WHERE fields IS NOT NULL
