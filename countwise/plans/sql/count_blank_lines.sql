-- Lines with no character above U+0020.
SELECT count(*) FILTER (WHERE NOT regexp_matches(line, '[^\x00-\x20]')) AS blank_lines
FROM text_lines
