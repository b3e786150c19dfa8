-- Links and distinct genes per category and support count.
SELECT category, support_count, count(*) AS links, count(DISTINCT mouse_gene_id) AS distinct_mouse_genes,
  count(DISTINCT human_gene_id) AS distinct_human_genes
FROM ortholog GROUP BY 1, 2
