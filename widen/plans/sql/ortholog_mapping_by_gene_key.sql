-- Mapping with filters matched by gene key through the joined gene.
SELECT COLUMNS(o.*) AS 'o_\0', COLUMNS(hg.*) AS 'hg_\0', COLUMNS(hmf.*) AS 'hmf_\0',
  COLUMNS(mg.*) AS 'mg_\0', COLUMNS(mmf.*) AS 'mmf_\0'
FROM ortholog o
LEFT JOIN mouse_gene mg ON mg.id = o.mouse_gene_id
LEFT JOIN mouse_mapping_filter mmf ON mmf.mouse_gene_id = mg.id
LEFT JOIN human_gene hg ON hg.id = o.human_gene_id
LEFT JOIN human_mapping_filter hmf ON hmf.human_gene_id = hg.id
