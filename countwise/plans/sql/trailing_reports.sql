-- Reports of every country dated after 2024-12-02 (30 days before 2025-01-01).
SELECT * FROM case_reports WHERE date > DATE '2025-01-01' - INTERVAL 30 DAY
