-- Definitions that the statements beside the queries share. DuckDB evaluates only those in use.
WITH
weather_rows AS (
    SELECT *,
           coalesce(regexp_matches(id, '[^ \t\r\n]'), false) AS has_key,
           CASE WHEN regexp_full_match(date_, '\d{8}') AND date_ >= '0001'
                THEN try_strptime(date_, '%Y%m%d')::DATE END AS day,
           CASE WHEN regexp_full_match(data_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(data_value AS DECIMAL(28, 10)) END AS number,
           has_key AND day IS NOT NULL AND (data_value IS NULL OR number IS NOT NULL) AS well_formed
    FROM weather_raw
),
mapped_weather AS (
    SELECT id AS station_id, source, day AS date_, common_kpi_name, common_unit,
           round(number * CASE WHEN common_kpi_name IN ('TMAX', 'TMIN', 'PRCP') THEN 0.1 ELSE 1.0 END, 10)
               ::DECIMAL(28, 10) AS data_value,
           observ_time, m_flag, q_flag, s_flag, file_year, published_on
    FROM weather_rows JOIN kpi_names ON source = 'noaa' AND orig_kpi_name = element
    WHERE well_formed
),
weather_records AS (
    SELECT *, row_number() OVER (
               ORDER BY observ_time NULLS LAST, m_flag NULLS FIRST, q_flag NULLS FIRST, s_flag NULLS FIRST,
                        data_value NULLS LAST) AS tie_break
    FROM mapped_weather
    WHERE year(date_) BETWEEN 2021 AND 2024
),
weather_watermark AS (
    SELECT coalesce(max(date_) + 1, DATE '2021-02-01') AS watermark FROM climate_facts WHERE source = 'noaa'
),
air_objects AS MATERIALIZED (
    SELECT * FROM air_lines WHERE json_valid(line) AND regexp_matches(line, '^\s*\{')
),
air_file_records AS (
    SELECT folder_day, file_name, line ->> '$.date.utc' AS date_utc, line ->> '$.date.local' AS date_local,
           line ->> 'parameter' AS parameter, line ->> 'value' AS value, line ->> 'unit' AS unit,
           line ->> 'location' AS location, line ->> 'city' AS city, line ->> 'country' AS country,
           line ->> '$.coordinates.latitude' AS latitude, line ->> '$.coordinates.longitude' AS longitude,
           line ->> 'sourceName' AS source_name, line ->> 'sourceType' AS source_type, line ->> 'mobile' AS mobile,
           line ->> '$.averagingPeriod.unit' AS averaging_unit, line ->> '$.averagingPeriod.value' AS averaging_value
    FROM air_objects
),
all_air_rows AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN regexp_matches(location, '[^ \t\r\n]') AND regexp_matches(country, '[^ \t\r\n]')
                THEN md5(location || coalesce(city, 'None') || country) || country END AS station_id,
           CASE WHEN regexp_matches(date_utc, '^\d{4}-\d\d-\d\d') AND date_utc >= '0001'
                THEN TRY_CAST(date_utc[:10] AS DATE) END AS date_,
           CASE WHEN regexp_full_match(date_utc[11:13], 'T([01]\d|2[0-3])')
                THEN date_ + to_hours(date_utc[12:13]::INT) END AS hour,
           CASE WHEN regexp_full_match(COLUMNS('^(value|latitude|longitude)$'),
                                       ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(COLUMNS('^(value|latitude|longitude)$') AS DECIMAL(28, 10)) END AS "\1_number",
           coalesce(averaging_unit = 'hours' AND averaging_value = '1', false) AS hourly
    FROM (SELECT true AS staged, * FROM air_raw UNION ALL BY NAME SELECT false AS staged, * FROM air_file_records)
),
hourly_air_rows AS NOT MATERIALIZED (
    SELECT * FROM all_air_rows
    WHERE station_id IS NOT NULL AND value_number IS NOT NULL AND hourly
      AND date_ BETWEEN DATE '2021-02-01' AND DATE '2024-12-31'
),
all_air_readings AS NOT MATERIALIZED (
    SELECT * REPLACE (value_number AS value)
    FROM hourly_air_rows JOIN kpi_names ON source = 'openaq' AND orig_kpi_name = parameter AND orig_unit = unit
),
air_rows AS (SELECT * FROM all_air_rows WHERE staged),
air_readings AS (SELECT * FROM all_air_readings WHERE staged),
air_file_readings AS (SELECT * FROM all_air_readings WHERE NOT staged),
station_fields AS (
    SELECT modified_at, trim(COLUMNS(* EXCLUDE modified_at), E' \t\r\n') AS "\0"
    FROM (SELECT modified_at, line[1:11] AS id, line[12:20] AS latitude, line[21:30] AS longitude,
                 line[31:37] AS elevation, line[38:40] AS state, line[41:71] AS name, line[72:75] AS gsn_flag,
                 line[76:79] AS hcn_crn_flag, line[80:255] AS wmo_id
          FROM station_lines)
),
station_entries AS (
    SELECT * FROM (
        SELECT modified_at, id AS station_id, name,
               CASE WHEN regexp_full_match(COLUMNS('.*(tude|elevation)'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN TRY_CAST(COLUMNS('.*(tude|elevation)') AS DECIMAL(28, 10)) END AS "\0"
        FROM station_fields)
    WHERE station_id <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL
),
inventory_fields AS (
    SELECT modified_at, trim(COLUMNS(* EXCLUDE modified_at), E' \t\r\n') AS "\0"
    FROM (SELECT modified_at, line[1:11] AS id, line[12:20] AS latitude, line[21:30] AS longitude,
                 line[31:35] AS element, line[36:40] AS from_year, line[41:255] AS until_year
          FROM inventory_lines)
),
inventory_entries AS (
    SELECT * FROM inventory_fields
    WHERE id <> '' AND regexp_full_match(from_year, '\d{4}') AND regexp_full_match(until_year, '\d{4}')
),
country_fields AS (
    SELECT modified_at, trim(line[1:3], E' \t\r\n') AS country_id, trim(line[4:255], E' \t\r\n') AS country
    FROM country_lines
),
valued_facts AS NOT MATERIALIZED (
    SELECT *, date_trunc('month', date_)::DATE AS month FROM climate_facts WHERE data_value IS NOT NULL
),
located AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS lam,
           least(floor(latitude), 89)::INT AS cell_lat, if(longitude = 180, -180, floor(longitude))::INT AS cell_lon
    FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
station_pairs AS (
    SELECT a.station_id AS from_id, a.source AS from_source, b.station_id AS to_id, b.source AS to_source,
           round(2 * 6371 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((a.lam - b.lam) / 2) ^ 2
           ))), 9) AS distance_km
    FROM located a JOIN located b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE distance_km <= 100
),
local_weather AS (
    SELECT from_id AS station_id, date_, common_kpi_name AS weather_kpi,
           arg_min(data_value, (distance_km, to_id)) AS weather
    FROM station_pairs JOIN valued_facts ON station_id = to_id
    WHERE to_source = 'noaa' AND distance_km <= 50
      AND from_id IN (SELECT station_id FROM climate_facts WHERE source = 'openaq')
      AND (common_kpi_name IN ('TMAX', 'TMIN') AND common_unit = '°C'
           OR common_kpi_name = 'PRCP' AND common_unit = 'mm')
    GROUP BY ALL
),
standard_mappings AS (
    SELECT name AS orig_kpi_name, orig_unit, upper(name) AS common_kpi_name, common_unit, source
    FROM (VALUES (['PRCP'], '1/10mm', 'mm', 'noaa'),
                 (['SNOW', 'SNWD'], 'mm', 'mm', 'noaa'),
                 (['TMAX', 'TMIN'], '1/10°C', '°C', 'noaa'),
                 (['o3', 'co', 'no2', 'so2'], 'ppm', 'ppm', 'openaq'),
                 (['o3', 'co', 'no2', 'so2', 'pm25', 'pm10'], 'µg/m³', 'µg/m³', 'openaq'))
         AS families (names, orig_unit, common_unit, source), unnest(names) AS members (name)
)
