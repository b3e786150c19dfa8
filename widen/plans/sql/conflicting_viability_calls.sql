-- Gene-allele pairs with two or more normalised categories, with the latest call's
-- category (greatest updated_at, NULL times last; ties by greatest id).
WITH c AS (
  SELECT *, nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS ncat,
    row_number() OVER (PARTITION BY mouse_gene_id, allele_accession_id
                       ORDER BY updated_at DESC NULLS LAST, id DESC) AS rn
  FROM combined_adult_viability WHERE allele_accession_id IS NOT NULL)
SELECT mouse_gene_id, allele_accession_id, list_sort(list_distinct(list(ncat))) AS normalised_categories,
  count(*) AS call_count, max(ncat) FILTER (WHERE rn = 1) AS latest_category
FROM c GROUP BY 1, 2 HAVING count(DISTINCT ncat) >= 2
