SELECT folder_day, file_name, date_utc, date_local, parameter,
       if(value_number IS NULL, NULL, TRY_CAST(value AS DOUBLE)) AS value, unit, location, city, country,
       if(latitude_number IS NULL, NULL, TRY_CAST(latitude AS DOUBLE)) AS latitude,
       if(longitude_number IS NULL, NULL, TRY_CAST(longitude AS DOUBLE)) AS longitude,
       source_name, source_type, mobile, averaging_unit, averaging_value
FROM all_air_rows WHERE NOT staged
