-- Links with a NULL or unknown mouse key or an unknown or NULL human key.
SELECT * FROM (
  SELECT o.id AS o_id,
    CASE WHEN o.mouse_gene_id IS NULL THEN 'null_key'
         WHEN NOT EXISTS (SELECT 1 FROM mouse_gene m WHERE m.id = o.mouse_gene_id) THEN 'missing' END AS mouse_problem,
    CASE WHEN o.human_gene_id IS NULL THEN 'null_key'
         WHEN NOT EXISTS (SELECT 1 FROM human_gene h WHERE h.id = o.human_gene_id) THEN 'missing' END AS human_problem
  FROM ortholog o)
WHERE mouse_problem IS NOT NULL OR human_problem IS NOT NULL
