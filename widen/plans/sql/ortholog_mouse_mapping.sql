-- Every link with its mouse gene's mapping rows.
SELECT COLUMNS(o.*) AS 'o_\0', m.*
FROM ortholog o LEFT JOIN (SELECT COLUMNS(mg.*) AS 'mg_\0', COLUMNS(f.*) AS 'mmf_\0'
                           FROM mouse_gene mg LEFT JOIN mouse_mapping_filter f ON f.mouse_gene_id = mg.id) m
  ON m.mg_id = o.mouse_gene_id
