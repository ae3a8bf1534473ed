-- The non-empty tokens of every line, case kept.
SELECT path, line_no, token
FROM (SELECT path, line_no, unnest(regexp_split_to_array(line, '[^\p{L}]+')) AS token FROM text_lines)
WHERE token <> ''
