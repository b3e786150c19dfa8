-- Wide rows per link from counts of annotation rows and profile rows.
WITH c AS (
  SELECT o.id AS o_id, o.mouse_gene_id, o.human_gene_id,
    (SELECT count(*) FROM fusil f WHERE f.ortholog_id = o.id) AS fusil_rows,
    CASE WHEN EXISTS (SELECT 1 FROM mouse_gene m WHERE m.id = o.mouse_gene_id)
         THEN greatest(1, (SELECT count(*) FROM (SELECT DISTINCT allele_accession_id, allele_symbol
                                                 FROM combined_adult_viability v WHERE v.mouse_gene_id = o.mouse_gene_id)))
         ELSE 0 END AS mouse_profile_rows,
    CASE WHEN EXISTS (SELECT 1 FROM human_gene h WHERE h.id = o.human_gene_id)
         THEN greatest(1, (SELECT count(*) FROM gnomad_plof g WHERE g.human_gene_id = o.human_gene_id))
         ELSE 0 END AS human_profile_rows
  FROM ortholog o)
SELECT *, greatest(1, fusil_rows) * greatest(1, mouse_profile_rows) * greatest(1, human_profile_rows) AS wide_rows FROM c
