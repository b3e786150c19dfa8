-- Links whose filter rows differ between matching by filter id and by gene key.
WITH sides AS (
  SELECT o.id AS o_id, 'mouse' AS side,
    COALESCE((SELECT list_sort(list(f.id)) FROM mouse_mapping_filter f WHERE f.id = o.mouse_gene_id), []::BIGINT[]) AS written_filter_ids,
    COALESCE((SELECT list_sort(list(f.id)) FROM mouse_mapping_filter f JOIN mouse_gene g ON g.id = f.mouse_gene_id
              WHERE f.mouse_gene_id = o.mouse_gene_id), []::BIGINT[]) AS gene_key_filter_ids
  FROM ortholog o WHERE o.mouse_gene_id IS NOT NULL
  UNION ALL
  SELECT o.id, 'human',
    COALESCE((SELECT list_sort(list(f.id)) FROM human_mapping_filter f WHERE f.id = o.human_gene_id), []::BIGINT[]),
    COALESCE((SELECT list_sort(list(f.id)) FROM human_mapping_filter f JOIN human_gene g ON g.id = f.human_gene_id
              WHERE f.human_gene_id = o.human_gene_id), []::BIGINT[])
  FROM ortholog o WHERE o.human_gene_id IS NOT NULL)
SELECT * FROM sides WHERE written_filter_ids <> gene_key_filter_ids
