-- Human genes with their mapping-filter rows by gene key.
SELECT COLUMNS(hg.*) AS 'hg_\0', COLUMNS(f.*) AS 'hmf_\0'
FROM human_gene hg LEFT JOIN human_mapping_filter f ON f.human_gene_id = hg.id
