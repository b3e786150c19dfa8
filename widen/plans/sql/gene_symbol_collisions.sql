-- Normalised symbols held by two or more genes of a species.
WITH s AS (
  SELECT 'mouse' AS species, nullif(lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), '') AS symbol_key, id FROM mouse_gene
  UNION ALL
  SELECT 'human', nullif(lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')), ''), id FROM human_gene)
SELECT species, symbol_key, count(DISTINCT id) AS gene_count, list_sort(list_distinct(list(id))) AS gene_ids
FROM s WHERE symbol_key IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2
