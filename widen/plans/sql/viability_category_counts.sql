-- Calls, genes and alleles per normalised viability category.
SELECT lower(trim(category)) AS category, count(*) AS calls, count(DISTINCT mouse_gene_id) AS genes,
  count(DISTINCT allele_accession_id) AS alleles
FROM combined_adult_viability GROUP BY 1
