-- Distinct bridge rows whose synonym or gene does not exist, with copy counts.
WITH b AS (
  SELECT 'mouse' AS species, mouse_gene_id AS gene_id, mouse_gene_synonym_id AS synonym_id, count(*) AS copies,
    mouse_gene_id IN (SELECT id FROM mouse_gene) AS has_gene,
    mouse_gene_synonym_id IN (SELECT id FROM mouse_gene_synonym) AS has_syn
  FROM mouse_gene_synonym_relation GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'human', human_gene_id, human_gene_synonym_id, count(*),
    human_gene_id IN (SELECT id FROM human_gene), human_gene_synonym_id IN (SELECT id FROM human_gene_synonym)
  FROM human_gene_synonym_relation GROUP BY 1, 2, 3)
SELECT species, gene_id, synonym_id,
  CASE WHEN NOT has_gene AND NOT has_syn THEN 'both' WHEN NOT has_syn THEN 'synonym' ELSE 'gene' END AS missing, copies
FROM b WHERE NOT has_gene OR NOT has_syn
