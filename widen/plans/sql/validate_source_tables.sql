-- Data-quality counts per table, check and column: NULL and dangling foreign keys,
-- repeated ids and repeated whole rows (column '*').
SELECT 'ortholog' AS table_name, 'null_key' AS check_name, 'mouse_gene_id' AS column_name, count(*) FILTER (WHERE mouse_gene_id IS NULL) AS bad_rows FROM ortholog
UNION ALL
SELECT 'ortholog', 'dangling_key', 'mouse_gene_id', count(*) FROM ortholog x WHERE x.mouse_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene y WHERE y.id = x.mouse_gene_id)
UNION ALL
SELECT 'ortholog' AS table_name, 'null_key' AS check_name, 'human_gene_id' AS column_name, count(*) FILTER (WHERE human_gene_id IS NULL) AS bad_rows FROM ortholog
UNION ALL
SELECT 'ortholog', 'dangling_key', 'human_gene_id', count(*) FROM ortholog x WHERE x.human_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM human_gene y WHERE y.id = x.human_gene_id)
UNION ALL
SELECT 'fusil' AS table_name, 'null_key' AS check_name, 'ortholog_id' AS column_name, count(*) FILTER (WHERE ortholog_id IS NULL) AS bad_rows FROM fusil
UNION ALL
SELECT 'fusil', 'dangling_key', 'ortholog_id', count(*) FROM fusil x WHERE x.ortholog_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ortholog y WHERE y.id = x.ortholog_id)
UNION ALL
SELECT 'fusil' AS table_name, 'null_key' AS check_name, 'mouse_gene_id' AS column_name, count(*) FILTER (WHERE mouse_gene_id IS NULL) AS bad_rows FROM fusil
UNION ALL
SELECT 'fusil', 'dangling_key', 'mouse_gene_id', count(*) FROM fusil x WHERE x.mouse_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene y WHERE y.id = x.mouse_gene_id)
UNION ALL
SELECT 'combined_adult_viability' AS table_name, 'null_key' AS check_name, 'mouse_gene_id' AS column_name, count(*) FILTER (WHERE mouse_gene_id IS NULL) AS bad_rows FROM combined_adult_viability
UNION ALL
SELECT 'combined_adult_viability', 'dangling_key', 'mouse_gene_id', count(*) FROM combined_adult_viability x WHERE x.mouse_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene y WHERE y.id = x.mouse_gene_id)
UNION ALL
SELECT 'mouse_gene_synonym' AS table_name, 'null_key' AS check_name, 'mgi_gene_acc_id' AS column_name, count(*) FILTER (WHERE mgi_gene_acc_id IS NULL) AS bad_rows FROM mouse_gene_synonym
UNION ALL
SELECT 'mouse_gene_synonym', 'dangling_key', 'mgi_gene_acc_id', count(*) FROM mouse_gene_synonym x WHERE x.mgi_gene_acc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene y WHERE y.mgi_gene_acc_id = x.mgi_gene_acc_id)
UNION ALL
SELECT 'mouse_gene_synonym_relation' AS table_name, 'null_key' AS check_name, 'mouse_gene_id' AS column_name, count(*) FILTER (WHERE mouse_gene_id IS NULL) AS bad_rows FROM mouse_gene_synonym_relation
UNION ALL
SELECT 'mouse_gene_synonym_relation', 'dangling_key', 'mouse_gene_id', count(*) FROM mouse_gene_synonym_relation x WHERE x.mouse_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene y WHERE y.id = x.mouse_gene_id)
UNION ALL
SELECT 'mouse_gene_synonym_relation' AS table_name, 'null_key' AS check_name, 'mouse_gene_synonym_id' AS column_name, count(*) FILTER (WHERE mouse_gene_synonym_id IS NULL) AS bad_rows FROM mouse_gene_synonym_relation
UNION ALL
SELECT 'mouse_gene_synonym_relation', 'dangling_key', 'mouse_gene_synonym_id', count(*) FROM mouse_gene_synonym_relation x WHERE x.mouse_gene_synonym_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene_synonym y WHERE y.id = x.mouse_gene_synonym_id)
UNION ALL
SELECT 'human_gene_synonym' AS table_name, 'null_key' AS check_name, 'hgnc_acc_id' AS column_name, count(*) FILTER (WHERE hgnc_acc_id IS NULL) AS bad_rows FROM human_gene_synonym
UNION ALL
SELECT 'human_gene_synonym', 'dangling_key', 'hgnc_acc_id', count(*) FROM human_gene_synonym x WHERE x.hgnc_acc_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM human_gene y WHERE y.hgnc_acc_id = x.hgnc_acc_id)
UNION ALL
SELECT 'human_gene_synonym_relation' AS table_name, 'null_key' AS check_name, 'human_gene_id' AS column_name, count(*) FILTER (WHERE human_gene_id IS NULL) AS bad_rows FROM human_gene_synonym_relation
UNION ALL
SELECT 'human_gene_synonym_relation', 'dangling_key', 'human_gene_id', count(*) FROM human_gene_synonym_relation x WHERE x.human_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM human_gene y WHERE y.id = x.human_gene_id)
UNION ALL
SELECT 'human_gene_synonym_relation' AS table_name, 'null_key' AS check_name, 'human_gene_synonym_id' AS column_name, count(*) FILTER (WHERE human_gene_synonym_id IS NULL) AS bad_rows FROM human_gene_synonym_relation
UNION ALL
SELECT 'human_gene_synonym_relation', 'dangling_key', 'human_gene_synonym_id', count(*) FROM human_gene_synonym_relation x WHERE x.human_gene_synonym_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM human_gene_synonym y WHERE y.id = x.human_gene_synonym_id)
UNION ALL
SELECT 'gnomad_plof' AS table_name, 'null_key' AS check_name, 'human_gene_id' AS column_name, count(*) FILTER (WHERE human_gene_id IS NULL) AS bad_rows FROM gnomad_plof
UNION ALL
SELECT 'gnomad_plof', 'dangling_key', 'human_gene_id', count(*) FROM gnomad_plof x WHERE x.human_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM human_gene y WHERE y.id = x.human_gene_id)
UNION ALL
SELECT 'mouse_mapping_filter' AS table_name, 'null_key' AS check_name, 'mouse_gene_id' AS column_name, count(*) FILTER (WHERE mouse_gene_id IS NULL) AS bad_rows FROM mouse_mapping_filter
UNION ALL
SELECT 'mouse_mapping_filter', 'dangling_key', 'mouse_gene_id', count(*) FROM mouse_mapping_filter x WHERE x.mouse_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mouse_gene y WHERE y.id = x.mouse_gene_id)
UNION ALL
SELECT 'human_mapping_filter' AS table_name, 'null_key' AS check_name, 'human_gene_id' AS column_name, count(*) FILTER (WHERE human_gene_id IS NULL) AS bad_rows FROM human_mapping_filter
UNION ALL
SELECT 'human_mapping_filter', 'dangling_key', 'human_gene_id', count(*) FROM human_mapping_filter x WHERE x.human_gene_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM human_gene y WHERE y.id = x.human_gene_id)
UNION ALL
SELECT 'ortholog', 'duplicate_id', 'id', count(*) FROM ortholog x WHERE (SELECT count(*) FROM ortholog y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'fusil', 'duplicate_id', 'id', count(*) FROM fusil x WHERE (SELECT count(*) FROM fusil y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'mouse_gene', 'duplicate_id', 'id', count(*) FROM mouse_gene x WHERE (SELECT count(*) FROM mouse_gene y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'combined_adult_viability', 'duplicate_id', 'id', count(*) FROM combined_adult_viability x WHERE (SELECT count(*) FROM combined_adult_viability y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'mouse_gene_synonym', 'duplicate_id', 'id', count(*) FROM mouse_gene_synonym x WHERE (SELECT count(*) FROM mouse_gene_synonym y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'human_gene', 'duplicate_id', 'id', count(*) FROM human_gene x WHERE (SELECT count(*) FROM human_gene y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'gnomad_plof', 'duplicate_id', 'id', count(*) FROM gnomad_plof x WHERE (SELECT count(*) FROM gnomad_plof y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'human_gene_synonym', 'duplicate_id', 'id', count(*) FROM human_gene_synonym x WHERE (SELECT count(*) FROM human_gene_synonym y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'mouse_mapping_filter', 'duplicate_id', 'id', count(*) FROM mouse_mapping_filter x WHERE (SELECT count(*) FROM mouse_mapping_filter y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'human_mapping_filter', 'duplicate_id', 'id', count(*) FROM human_mapping_filter x WHERE (SELECT count(*) FROM human_mapping_filter y WHERE y.id = x.id) > 1
UNION ALL
SELECT 'ortholog', 'repeated_row', '*', (SELECT count(*) FROM ortholog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ortholog))
UNION ALL
SELECT 'fusil', 'repeated_row', '*', (SELECT count(*) FROM fusil) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fusil))
UNION ALL
SELECT 'mouse_gene', 'repeated_row', '*', (SELECT count(*) FROM mouse_gene) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mouse_gene))
UNION ALL
SELECT 'combined_adult_viability', 'repeated_row', '*', (SELECT count(*) FROM combined_adult_viability) - (SELECT count(*) FROM (SELECT DISTINCT * FROM combined_adult_viability))
UNION ALL
SELECT 'mouse_gene_synonym', 'repeated_row', '*', (SELECT count(*) FROM mouse_gene_synonym) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mouse_gene_synonym))
UNION ALL
SELECT 'mouse_gene_synonym_relation', 'repeated_row', '*', (SELECT count(*) FROM mouse_gene_synonym_relation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mouse_gene_synonym_relation))
UNION ALL
SELECT 'human_gene', 'repeated_row', '*', (SELECT count(*) FROM human_gene) - (SELECT count(*) FROM (SELECT DISTINCT * FROM human_gene))
UNION ALL
SELECT 'gnomad_plof', 'repeated_row', '*', (SELECT count(*) FROM gnomad_plof) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gnomad_plof))
UNION ALL
SELECT 'human_gene_synonym', 'repeated_row', '*', (SELECT count(*) FROM human_gene_synonym) - (SELECT count(*) FROM (SELECT DISTINCT * FROM human_gene_synonym))
UNION ALL
SELECT 'human_gene_synonym_relation', 'repeated_row', '*', (SELECT count(*) FROM human_gene_synonym_relation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM human_gene_synonym_relation))
UNION ALL
SELECT 'mouse_mapping_filter', 'repeated_row', '*', (SELECT count(*) FROM mouse_mapping_filter) - (SELECT count(*) FROM (SELECT DISTINCT * FROM mouse_mapping_filter))
UNION ALL
SELECT 'human_mapping_filter', 'repeated_row', '*', (SELECT count(*) FROM human_mapping_filter) - (SELECT count(*) FROM (SELECT DISTINCT * FROM human_mapping_filter))
