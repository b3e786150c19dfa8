-- Link annotations whose mouse gene differs from their link's.
SELECT f.id AS f_id, f.ortholog_id AS f_ortholog_id, f.mouse_gene_id AS f_mouse_gene_id, o.mouse_gene_id AS o_mouse_gene_id
FROM fusil f JOIN ortholog o ON o.id = f.ortholog_id
WHERE f.mouse_gene_id IS DISTINCT FROM o.mouse_gene_id
