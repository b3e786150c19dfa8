-- The three best-supported links of every human gene, ties by smaller link id.
SELECT human_gene_id, rank, o_id, mouse_gene_id, support_count FROM (
  SELECT human_gene_id, CAST(row_number() OVER (PARTITION BY human_gene_id ORDER BY support_count DESC NULLS LAST, id) AS INTEGER) AS rank,
    id AS o_id, mouse_gene_id, support_count
  FROM ortholog) WHERE rank <= 3
