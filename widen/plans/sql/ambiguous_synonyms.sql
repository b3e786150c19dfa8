-- Normalised synonym texts reached through the bridge from two or more genes.
WITH p AS (
  SELECT DISTINCT 'mouse' AS species, nullif(lower(regexp_replace(s.synonym, '^\s+|\s+$', '', 'g')), '') AS term,
    r.mouse_gene_id AS gene_id
  FROM mouse_gene_synonym_relation r JOIN mouse_gene_synonym s ON s.id = r.mouse_gene_synonym_id
  UNION
  SELECT DISTINCT 'human', nullif(lower(regexp_replace(s.synonym, '^\s+|\s+$', '', 'g')), ''), r.human_gene_id
  FROM human_gene_synonym_relation r JOIN human_gene_synonym s ON s.id = r.human_gene_synonym_id)
SELECT species, term, count(*) AS gene_count, list_sort(list(gene_id)) AS gene_ids
FROM p WHERE term IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
