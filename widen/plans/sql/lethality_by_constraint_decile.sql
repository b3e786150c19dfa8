-- Lethal share per decile of max pli over distinct best-supported pairs of called genes.
WITH pairs AS (
  SELECT DISTINCT mouse_gene_id, human_gene_id FROM ortholog
  WHERE is_max_mouse_to_human = 'max' AND mouse_gene_id IS NOT NULL AND human_gene_id IS NOT NULL),
pli AS (SELECT human_gene_id, max(pli) AS max_pli FROM gnomad_plof WHERE pli IS NOT NULL GROUP BY 1),
called AS (SELECT mouse_gene_id, bool_or(lower(trim(category)) = 'lethal') AS lethal
           FROM combined_adult_viability WHERE category IS NOT NULL GROUP BY 1)
SELECT CAST(least(9, floor(max_pli * 10)) AS INTEGER) AS decile, count(*) AS pairs,
  sum(CASE WHEN lethal THEN 1 ELSE 0 END) AS lethal_pairs,
  sum(CASE WHEN lethal THEN 1 ELSE 0 END) / count(*) AS lethal_share
FROM pairs JOIN pli USING (human_gene_id) JOIN called USING (mouse_gene_id)
GROUP BY 1
