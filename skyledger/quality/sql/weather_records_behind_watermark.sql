WITH records AS (FROM mapped_weather WHERE date_ BETWEEN DATE '2021-01-01' AND published_on),
arrivals AS (
    SELECT station_id, date_, common_kpi_name, common_unit, min(published_on) AS first_published
    FROM records GROUP BY ALL
)
SELECT *, (first_published - date_)::INT AS days_late
FROM (
    SELECT *, coalesce(greatest((SELECT max(r.date_) FROM records r WHERE r.published_on < first_published),
                                (SELECT max(f.date_) FROM climate_facts f WHERE source = 'noaa')) + 1,
                       DATE '2021-02-01') AS watermark
    FROM arrivals ANTI JOIN climate_facts USING (station_id, date_, common_kpi_name, common_unit))
WHERE date_ < watermark
