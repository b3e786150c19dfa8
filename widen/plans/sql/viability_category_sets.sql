-- Category set and call count per gene and non-NULL allele accession.
SELECT mouse_gene_id, allele_accession_id,
  COALESCE(list_sort(list_distinct(list(category))), []::VARCHAR[]) AS categories, count(*) AS call_count
FROM combined_adult_viability WHERE allele_accession_id IS NOT NULL
GROUP BY mouse_gene_id, allele_accession_id
