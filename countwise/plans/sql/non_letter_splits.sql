-- Each line split on runs of non-letters, empty strings at the ends kept.
SELECT path, line_no, regexp_split_to_array(line, '[^\p{L}]+') AS tokens FROM text_lines
