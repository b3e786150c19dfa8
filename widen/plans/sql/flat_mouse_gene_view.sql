-- Flat mouse view: genes x viability rows x fusil rows by gene x bridge rows with synonyms.
SELECT COLUMNS(mg.*) AS 'mg_\0', COLUMNS(f.*) AS 'f_\0', COLUMNS(s.*) AS 'mgs_\0', COLUMNS(c.*) AS 'cav_\0'
FROM mouse_gene mg
LEFT JOIN combined_adult_viability c ON c.mouse_gene_id = mg.id
LEFT JOIN fusil f ON f.mouse_gene_id = mg.id
LEFT JOIN mouse_gene_synonym_relation r ON r.mouse_gene_id = mg.id
LEFT JOIN mouse_gene_synonym s ON s.id = r.mouse_gene_synonym_id
