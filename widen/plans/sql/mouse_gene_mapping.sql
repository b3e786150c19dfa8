-- Mouse genes with their mapping-filter rows by gene key.
SELECT COLUMNS(mg.*) AS 'mg_\0', COLUMNS(f.*) AS 'mmf_\0'
FROM mouse_gene mg LEFT JOIN mouse_mapping_filter f ON f.mouse_gene_id = mg.id
