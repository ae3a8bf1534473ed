-- Trailing 30-day mean daily new cases per country and location as of 2025-01-01,
-- one row per region name. Placeholders as in regional_mean.sql.
WITH r AS (
  SELECT country_code, location_key AS location, coalesce(subregion1_name, '') AS name,
         coalesce(CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN try_cast(d AS INTEGER) END, 0) AS v
  FROM (SELECT *, translate(new_confirmed, '{digits}', '{digit_values}') AS d FROM case_reports)
  WHERE date > DATE '2025-01-01' - INTERVAL 30 DAY)
SELECT country_code, location, name, mean
FROM (SELECT DISTINCT country_code, location, name FROM r)
JOIN (SELECT country_code, location, avg(v) AS mean FROM r GROUP BY 1, 2) USING (country_code, location)
