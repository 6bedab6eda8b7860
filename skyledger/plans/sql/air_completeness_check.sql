SELECT *, n_lines - n_staged AS n_missing, n_lines = n_staged AS file_complete,
       bool_and(n_lines = n_staged) OVER (PARTITION BY folder_day) AS folder_complete
FROM (
    SELECT folder_day, file_name, count(*) AS n_lines,
           count(*) FILTER (line_id IN (SELECT line_id FROM air_objects)) AS n_staged
    FROM air_lines GROUP BY ALL)
