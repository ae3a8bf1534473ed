-- Every report as a typed record, raw values kept.
SELECT date, new_confirmed AS confirmed, location_key AS location, subregion1_name AS subregion_name
FROM case_reports
