-- Gene pairs carried by two or more links.
SELECT mouse_gene_id, human_gene_id, count(*) AS link_count, list_sort(list(id)) AS link_ids,
  max(support_count) AS max_support_count
FROM ortholog WHERE mouse_gene_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
