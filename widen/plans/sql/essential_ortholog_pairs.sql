-- Links from an existing lethal mouse gene to an existing human gene with max pli >= 0.9.
SELECT o.id AS o_id, o.mouse_gene_id, o.human_gene_id, mg.symbol AS mouse_symbol, hg.symbol AS human_symbol,
  (SELECT max(pli) FROM gnomad_plof g WHERE g.human_gene_id = o.human_gene_id) AS max_pli, o.support_count
FROM ortholog o JOIN mouse_gene mg ON mg.id = o.mouse_gene_id JOIN human_gene hg ON hg.id = o.human_gene_id
WHERE EXISTS (SELECT 1 FROM combined_adult_viability c WHERE c.mouse_gene_id = o.mouse_gene_id
              AND lower(trim(c.category)) = 'lethal')
  AND (SELECT max(pli) FROM gnomad_plof g WHERE g.human_gene_id = o.human_gene_id) >= 0.9
