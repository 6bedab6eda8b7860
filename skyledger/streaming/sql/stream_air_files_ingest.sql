SELECT folder_day, file_name, count(*) AS n_records, count(DISTINCT location) AS n_locations,
       min(date_utc) AS min_date_utc, max(date_utc) AS max_date_utc
FROM air_file_records GROUP BY ALL
