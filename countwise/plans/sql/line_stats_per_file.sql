-- Line count, blank lines and UTF-16 length figures per source file.
SELECT path, count(*) AS n_lines,
       count(*) FILTER (WHERE NOT regexp_matches(line, '[^\x00-\x20]')) AS blank_lines,
       CAST(sum(len) AS BIGINT) AS total, CAST(max(len) AS BIGINT) AS longest
FROM (SELECT path, line, length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]')) AS len FROM text_lines)
GROUP BY path
