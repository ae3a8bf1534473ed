-- One 'n:word' line per non-null pair; null parts are written as 'null'.
SELECT coalesce(CAST(p.n AS VARCHAR), 'null') || ':' || coalesce(p.word, 'null') AS line
FROM (SELECT unnest(pairs) AS p FROM pair_groups)
WHERE p IS NOT NULL
