-- Quarantined calls with the first reason that applies.
SELECT * FROM (
  SELECT c.id, c.mouse_gene_id, c.category,
    CASE WHEN NOT EXISTS (SELECT 1 FROM mouse_gene m WHERE m.id = c.mouse_gene_id) THEN 'unknown_gene'
         WHEN c.category IS NULL OR trim(c.category) = '' THEN 'null_category'
         WHEN lower(trim(c.category)) NOT IN ('lethal', 'subviable', 'viable') THEN 'bad_category'
         WHEN c.allele_accession_id IS NULL THEN 'null_accession' END AS reason
  FROM combined_adult_viability c) WHERE reason IS NOT NULL
