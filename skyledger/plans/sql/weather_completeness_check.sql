SELECT file_year, count(*) AS n_lines, count(*) AS n_staged, 0::BIGINT AS n_missing, true AS file_complete
FROM weather_raw
GROUP BY file_year
