-- Genes no link names.
SELECT 'mouse' AS species, id AS gene_id, mgi_gene_acc_id AS accession, symbol FROM mouse_gene m
WHERE NOT EXISTS (SELECT 1 FROM ortholog o WHERE o.mouse_gene_id = m.id)
UNION ALL
SELECT 'human', id, hgnc_acc_id, symbol FROM human_gene h
WHERE NOT EXISTS (SELECT 1 FROM ortholog o WHERE o.human_gene_id = h.id)
