-- Trailing 30-day mean daily new cases per UA location as of 2025-01-01, one row
-- per region name. {digits} and {digit_values} are filled with every non-ASCII
-- decimal digit and its ASCII value, so digits of any script parse.
WITH r AS (
  SELECT location_key AS location, coalesce(subregion1_name, '') AS name,
         coalesce(CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN try_cast(d AS INTEGER) END, 0) AS v
  FROM (SELECT *, translate(new_confirmed, '{digits}', '{digit_values}') AS d FROM case_reports)
  WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY)
SELECT location, name, mean
FROM (SELECT DISTINCT location, name FROM r)
JOIN (SELECT location, avg(v) AS mean FROM r GROUP BY location) USING (location)
