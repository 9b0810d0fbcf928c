WITH days AS (
    SELECT unnest(['2023-12-31', '2024-05-13', '2024-06-30', '2024-08-31', '2024-09-30',
                   '2025-02-09', '2025-03-01'])::DATE AS as_of_day
),
-- Within an unbroken, unchanged run the age falls by one from each snapshot to the next.
runs AS (
    SELECT *, age + row_number() OVER (PARTITION BY listing, details ORDER BY snapshot_date) AS run
    FROM listings
),
dated AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY listing, details, run) AS valid_from FROM runs
)
SELECT as_of_day, lastname, firstname, midname, busname, category, specialty, upin, npi, dob,
    address, city, statecode, zip, excltype, excldate, reindate, waiverdate, wvrstate, valid_from
FROM days JOIN dated ON snapshot_date <= as_of_day AND coalesce(as_of_day < next_date, true)
