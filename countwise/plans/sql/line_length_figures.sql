-- Line count, blank lines and UTF-16 length figures of all lines together.
SELECT count(*) AS n_lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '[^\x00-\x20]')) AS blank_lines,
       CAST(coalesce(sum(len), 0) AS BIGINT) AS total, CAST(min(len) AS BIGINT) AS shortest,
       CAST(max(len) AS BIGINT) AS longest
FROM (SELECT line, length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]')) AS len FROM text_lines)
