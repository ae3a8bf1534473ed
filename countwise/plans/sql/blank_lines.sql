-- Whether each line has no character above U+0020.
SELECT path, line_no, NOT regexp_matches(line, '[^\x00-\x20]') AS blank FROM text_lines
