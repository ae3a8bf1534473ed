-- One row per word occurrence with its 1-based position among the line's words.
SELECT path, line_no, CAST(position AS INTEGER) AS position,
       lower(regexp_replace(regexp_replace(w, '([\p{Lu}\p{Ll}\p{Lt}])Σ$', '\1ς'), 'İ', 'i' || chr(775), 'g')) AS word
FROM (SELECT path, line_no, unnest(generate_series(1, len(ws))) AS position, unnest(ws) AS w
      FROM (SELECT path, line_no, regexp_extract_all(line, '\p{L}+') AS ws FROM text_lines)
      WHERE len(ws) > 0)
