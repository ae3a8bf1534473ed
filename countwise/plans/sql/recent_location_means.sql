-- Mean parsed count per UA location after 2024-12-02. Placeholders as in regional_mean.sql.
SELECT location_key AS location,
       avg(coalesce(CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN try_cast(d AS INTEGER) END, 0)) AS mean
FROM (SELECT *, translate(new_confirmed, '{digits}', '{digit_values}') AS d FROM case_reports)
WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY
GROUP BY 1
