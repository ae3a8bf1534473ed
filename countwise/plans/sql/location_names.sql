-- Every report's location and region name, null read as ''.
SELECT location_key AS location, coalesce(subregion1_name, '') AS name FROM case_reports
