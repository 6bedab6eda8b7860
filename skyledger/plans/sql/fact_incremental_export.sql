SELECT CASE WHEN date_ <= DATE '2022-12-31' THEN DATE '2022-12-31'
            WHEN date_ <= DATE '2023-11-30' THEN DATE '2023-11-30'
            ELSE DATE '2024-01-10' END AS fetch_date, *
FROM climate_facts WHERE date_ <= DATE '2024-01-10'
