WITH temperatures AS (FROM valued_facts WHERE common_kpi_name IN ('TMAX', 'TMIN') AND common_unit = '°C')
SELECT station_id, date_, common_kpi_name, common_unit, rule, data_value
FROM (
    SELECT 'temperature_range' AS rule, * FROM temperatures WHERE data_value < -90 OR data_value > 60
    UNION ALL
    SELECT 'negative_amount', * FROM valued_facts WHERE common_unit <> '°C' AND data_value < 0
    UNION ALL
    SELECT 'tmin_above_tmax', low.* FROM temperatures low JOIN temperatures high USING (station_id, date_)
    WHERE low.common_kpi_name = 'TMIN' AND high.common_kpi_name = 'TMAX' AND low.data_value > high.data_value
    UNION ALL
    SELECT 'temperature_spike', t.* FROM temperatures t
    JOIN temperatures p ON (p.station_id, p.common_kpi_name, p.date_) = (t.station_id, t.common_kpi_name, t.date_ - 1)
    JOIN temperatures n ON (n.station_id, n.common_kpi_name, n.date_) = (t.station_id, t.common_kpi_name, t.date_ + 1)
    WHERE abs(t.data_value - p.data_value) > 25 AND abs(t.data_value - n.data_value) > 25)
