-- Latest call per gene and accession among calls recorded at or before 2020-01-01 UTC.
SELECT mouse_gene_id, allele_accession_id, id, allele_symbol, category, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY mouse_gene_id, allele_accession_id ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
  FROM combined_adult_viability WHERE updated_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00') WHERE rn = 1
