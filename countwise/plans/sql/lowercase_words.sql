-- Each line's letter runs, lower-cased after splitting (with the two case rules
-- DuckDB's lower() lacks, as in count_words.sql).
SELECT path, line_no,
       list_transform(regexp_extract_all(line, '\p{L}+'),
                      lambda w: lower(regexp_replace(regexp_replace(w, '([\p{Lu}\p{Ll}\p{Lt}])Σ$', '\1ς'), 'İ', 'i' || chr(775), 'g'))) AS words
FROM text_lines
