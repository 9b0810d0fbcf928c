SELECT file_name, count(*) AS row_count, count(DISTINCT listing || details) AS distinct_count,
    min(file_name) OVER (PARTITION BY list_sort(list(listing || details))) AS same_as
FROM records
GROUP BY file_name
