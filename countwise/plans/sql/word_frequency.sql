-- Lower-cased words occurring more than 100 times.
SELECT lower(regexp_replace(regexp_replace(w, '([\p{Lu}\p{Ll}\p{Lt}])Σ$', '\1ς'), 'İ', 'i' || chr(775), 'g')) AS word,
       count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '\p{L}+')) AS w FROM text_lines)
GROUP BY 1
HAVING count(*) > 100
