SELECT party[1] AS lastname, party[2] AS firstname, party[3] AS busname, party[4] AS dob,
    snapshot_date AS last_seen, next_date AS removed_on, min(excldate_day) AS first_excldate,
    max(reindate_day) AS stated_reindate, (next_date - min(excldate_day))::INT AS days_excluded
FROM snapshot_rows
WHERE party IS NOT NULL
GROUP BY party, snapshot_date, next_date
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY party) AND next_date IS NOT NULL
