-- Trailing 30-day mean per UA location as of 2025-01-01, counting each location
-- and day once by its latest restatement (greatest last_update; ties are copies).
-- Placeholders as in regional_mean.sql.
WITH kept AS (
  SELECT *, row_number() OVER (PARTITION BY location_key, date ORDER BY last_update DESC) AS version_rank
  FROM case_reports
  WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY),
r AS (
  SELECT location_key AS location, coalesce(subregion1_name, '') AS name,
         coalesce(CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN try_cast(d AS INTEGER) END, 0) AS v
  FROM (SELECT *, translate(new_confirmed, '{digits}', '{digit_values}') AS d FROM kept WHERE version_rank = 1))
SELECT location, name, mean
FROM (SELECT DISTINCT location, name FROM r)
JOIN (SELECT location, avg(v) AS mean FROM r GROUP BY location) USING (location)
