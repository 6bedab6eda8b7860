SELECT run_date, file_year, weather_raw.* EXCLUDE (file_year, published_on)
FROM weather_raw
JOIN (SELECT watermark, unnest([DATE '2023-12-28', DATE '2024-01-10']) AS run_date FROM weather_watermark)
  ON published_on <= run_date
WHERE file_year BETWEEN year(watermark) AND year(run_date) - 1
   OR file_year = year(run_date) AND (dayofyear(watermark) = 1 OR date_ >= strftime(watermark, '%Y%m%d'))
