SELECT 'append' AS load_mode, folder_day, * EXCLUDE (folder_day, file_name) FROM air_raw
UNION ALL
SELECT 'truncate', folder_day, * EXCLUDE (folder_day, file_name) FROM air_raw
WHERE folder_day = (SELECT max(folder_day) FROM air_raw)
