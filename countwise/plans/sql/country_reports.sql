-- Reports of UA, every date.
SELECT * FROM case_reports WHERE country_code = 'UA'
