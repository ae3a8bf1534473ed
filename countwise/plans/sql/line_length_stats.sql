-- Line-length distribution in UTF-16 units: code points plus one per astral character.
SELECT count(*) AS n_lines, CAST(coalesce(sum(len), 0) AS BIGINT) AS total,
       CAST(min(len) AS BIGINT) AS shortest, CAST(max(len) AS BIGINT) AS longest, avg(len) AS mean
FROM (SELECT length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]')) AS len FROM text_lines)
