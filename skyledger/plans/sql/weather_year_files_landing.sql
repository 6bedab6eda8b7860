SELECT file_year, nullif(COLUMNS(* EXCLUDE (file_year, published_on)), '') AS "\0" FROM weather_raw
