-- Per source table: prefix, rows, columns and first prefixed column.
SELECT 'ortholog' AS table_name, 'o_' AS prefix, (SELECT count(*) FROM ortholog) AS row_count, 8 AS column_count, 'o_id' AS first_column
UNION ALL SELECT 'fusil', 'f_', (SELECT count(*) FROM fusil), 5, 'f_id'
UNION ALL SELECT 'mouse_gene', 'mg_', (SELECT count(*) FROM mouse_gene), 10, 'mg_id'
UNION ALL SELECT 'combined_adult_viability', 'cav_', (SELECT count(*) FROM combined_adult_viability), 6, 'cav_id'
UNION ALL SELECT 'mouse_gene_synonym', 'mgs_', (SELECT count(*) FROM mouse_gene_synonym), 3, 'mgs_id'
UNION ALL SELECT 'mouse_gene_synonym_relation', 'mgsr_', (SELECT count(*) FROM mouse_gene_synonym_relation), 2, 'mgsr_mouse_gene_id'
UNION ALL SELECT 'human_gene', 'hg_', (SELECT count(*) FROM human_gene), 5, 'hg_id'
UNION ALL SELECT 'gnomad_plof', 'gnp_', (SELECT count(*) FROM gnomad_plof), 12, 'gnp_id'
UNION ALL SELECT 'human_gene_synonym', 'hgs_', (SELECT count(*) FROM human_gene_synonym), 3, 'hgs_id'
UNION ALL SELECT 'human_gene_synonym_relation', 'hgsr_', (SELECT count(*) FROM human_gene_synonym_relation), 2, 'hgsr_human_gene_id'
UNION ALL SELECT 'mouse_mapping_filter', 'mmf_', (SELECT count(*) FROM mouse_mapping_filter), 3, 'mmf_id'
UNION ALL SELECT 'human_mapping_filter', 'hmf_', (SELECT count(*) FROM human_mapping_filter), 3, 'hmf_id'
