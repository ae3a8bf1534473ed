-- UA reports dated after 2024-12-02 (30 days before 2025-01-01), raw values kept.
SELECT date, new_confirmed AS confirmed, location_key AS location, subregion1_name AS subregion_name
FROM case_reports
WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY
