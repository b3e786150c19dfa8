-- Calls whose normalised category differs from the previous call of the same allele.
WITH c AS (
  SELECT mouse_gene_id, allele_accession_id, id, updated_at,
    nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS new_category,
    row_number() OVER w AS rn,
    lag(nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '')) OVER w AS previous_category
  FROM combined_adult_viability WHERE allele_accession_id IS NOT NULL
  WINDOW w AS (PARTITION BY mouse_gene_id, allele_accession_id ORDER BY updated_at ASC NULLS FIRST, id))
SELECT mouse_gene_id, allele_accession_id, id, updated_at, previous_category, new_category
FROM c WHERE rn > 1 AND new_category IS DISTINCT FROM previous_category
