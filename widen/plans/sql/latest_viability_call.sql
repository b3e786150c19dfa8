-- Latest call per gene and accession (NULL accession its own group), ties by greatest id.
SELECT mouse_gene_id, allele_accession_id, id, allele_symbol, category, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY mouse_gene_id, allele_accession_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
  FROM combined_adult_viability) WHERE rn = 1
