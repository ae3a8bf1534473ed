-- Every report's location and parsed count. Placeholders as in regional_mean.sql.
SELECT location_key AS location,
       coalesce(CASE WHEN regexp_full_match(d, '[+-]?[0-9]+') THEN try_cast(d AS INTEGER) END, 0) AS value
FROM (SELECT *, translate(new_confirmed, '{digits}', '{digit_values}') AS d FROM case_reports)
