-- Per UA location: its distinct names ever seen, and its values of the trailing
-- 30 days as of 2025-01-01, both sorted. Placeholders as in regional_mean.sql.
WITH l AS (
  SELECT DISTINCT location_key AS location, coalesce(subregion1_name, '') AS name
  FROM case_reports WHERE country_code = 'UA'),
r AS (
  SELECT location_key AS location,
         coalesce(CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN try_cast(d AS INTEGER) END, 0) AS v
  FROM (SELECT *, translate(new_confirmed, '{digits}', '{digit_values}') AS d FROM case_reports)
  WHERE country_code = 'UA' AND date > DATE '2025-01-01' - INTERVAL 30 DAY),
names AS (SELECT location, list_sort(list(name)) AS names FROM l GROUP BY 1),
vals AS (SELECT location, list_sort(list(v)) AS vals FROM r GROUP BY 1)
SELECT coalesce(names.location, vals.location) AS location,
       coalesce(names, []) AS names,
       coalesce(vals, CAST([] AS INTEGER[])) AS "values"
FROM names FULL OUTER JOIN vals ON names.location = vals.location
