SELECT source, max(date_) AS latest_date, coalesce(max(date_) + 1, DATE '2021-02-01') AS watermark
FROM (VALUES ('noaa'), ('openaq'), ('events')) AS configured (source) LEFT JOIN climate_facts USING (source)
GROUP BY source
