-- Every link with its human gene's mapping rows.
SELECT COLUMNS(o.*) AS 'o_\0', h.*
FROM ortholog o LEFT JOIN (SELECT COLUMNS(hg.*) AS 'hg_\0', COLUMNS(f.*) AS 'hmf_\0'
                           FROM human_gene hg LEFT JOIN human_mapping_filter f ON f.human_gene_id = hg.id) h
  ON h.hg_id = o.human_gene_id
