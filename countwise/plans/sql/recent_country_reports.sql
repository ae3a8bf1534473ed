-- UA reports dated after 2024-12-02, all columns.
SELECT * FROM case_reports WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY
