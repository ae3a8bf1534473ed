-- Each line's length in UTF-16 units: code points plus one per astral character.
SELECT path, line_no, CAST(length(line) + len(regexp_extract_all(line, '[\x{10000}-\x{10FFFF}]')) AS BIGINT) AS length
FROM text_lines
