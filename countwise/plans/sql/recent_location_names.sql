-- Distinct location and region name among UA reports after 2024-12-02.
SELECT DISTINCT location_key AS location, coalesce(subregion1_name, '') AS name
FROM case_reports
WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY
