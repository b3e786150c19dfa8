-- Pairs whose genes each have exactly one distinct partner among links to existing genes.
WITH l AS (
  SELECT o.mouse_gene_id, o.human_gene_id FROM ortholog o
  WHERE o.mouse_gene_id IN (SELECT id FROM mouse_gene) AND o.human_gene_id IN (SELECT id FROM human_gene))
SELECT l.mouse_gene_id, l.human_gene_id, mg.symbol AS mouse_symbol, hg.symbol AS human_symbol, count(*) AS link_count
FROM l JOIN mouse_gene mg ON mg.id = l.mouse_gene_id JOIN human_gene hg ON hg.id = l.human_gene_id
WHERE (SELECT count(DISTINCT x.human_gene_id) FROM l x WHERE x.mouse_gene_id = l.mouse_gene_id) = 1
  AND (SELECT count(DISTINCT x.mouse_gene_id) FROM l x WHERE x.human_gene_id = l.human_gene_id) = 1
GROUP BY l.mouse_gene_id, l.human_gene_id, mg.symbol, hg.symbol
