WITH known AS (SELECT station_id, elevation FROM stations WHERE elevation NOT IN (-999.9, -99999.9)),
donors AS (
    SELECT from_id AS station_id, to_id AS donor_id, elevation, distance_km
    FROM station_pairs JOIN known ON known.station_id = to_id
    WHERE to_source = 'noaa' AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY from_id ORDER BY distance_km, to_id) = 1
)
FROM (SELECT station_id FROM stations ANTI JOIN known USING (station_id) WHERE source = 'openaq')
LEFT JOIN donors USING (station_id)
