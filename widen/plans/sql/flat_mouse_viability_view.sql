SELECT COLUMNS(g.*) AS 'mg_\0', COLUMNS(f.*) AS 'f_\0', COLUMNS(s.*) AS 'mgs_\0', COLUMNS(v.*) AS 'cav_\0', COLUMNS(e.*) AS 'iev_\0'
FROM mouse_gene g
LEFT JOIN fusil f ON f.mouse_gene_id = g.id
LEFT JOIN combined_adult_viability v ON v.mouse_gene_id = g.id
LEFT JOIN embryo_viability e ON e.mouse_gene_id = g.id
LEFT JOIN mouse_gene_synonym_relation r ON r.mouse_gene_id = g.id
LEFT JOIN mouse_gene_synonym s ON s.id = r.mouse_gene_synonym_id
