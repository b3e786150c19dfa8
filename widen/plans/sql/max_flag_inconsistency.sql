-- Links flagged best although another link of the same gene has more support.
SELECT o.id AS o_id, 'mouse_to_human' AS direction, o.support_count,
  (SELECT max(x.support_count) FROM ortholog x WHERE x.mouse_gene_id = o.mouse_gene_id) AS best_support
FROM ortholog o
WHERE o.mouse_gene_id IS NOT NULL AND o.is_max_mouse_to_human = 'max'
  AND o.support_count < (SELECT max(x.support_count) FROM ortholog x WHERE x.mouse_gene_id = o.mouse_gene_id)
UNION ALL
SELECT o.id, 'human_to_mouse', o.support_count,
  (SELECT max(x.support_count) FROM ortholog x WHERE x.human_gene_id = o.human_gene_id)
FROM ortholog o
WHERE o.human_gene_id IS NOT NULL AND o.is_max_human_to_mouse = 'max'
  AND o.support_count < (SELECT max(x.support_count) FROM ortholog x WHERE x.human_gene_id = o.human_gene_id)
