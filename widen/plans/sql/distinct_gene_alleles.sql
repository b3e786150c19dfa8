-- Distinct gene and allele pairs over genes left-joined to their calls.
SELECT DISTINCT mg.id AS mg_id, c.allele_accession_id AS cav_allele_accession_id, c.allele_symbol AS cav_allele_symbol
FROM mouse_gene mg LEFT JOIN combined_adult_viability c ON c.mouse_gene_id = mg.id
