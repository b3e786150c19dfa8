-- One search document per human gene.
SELECT hg.id AS hg_id, hg.hgnc_acc_id AS accession, hg.symbol, hg.name,
  COALESCE((SELECT list_sort(list_distinct(list(s.synonym)))
            FROM human_gene_synonym_relation r JOIN human_gene_synonym s ON s.id = r.human_gene_synonym_id
            WHERE r.human_gene_id = hg.id AND s.synonym IS NOT NULL), []::VARCHAR[]) AS synonyms,
  COALESCE((SELECT list_sort(list_distinct(list(m.symbol))) FROM ortholog o JOIN mouse_gene m ON m.id = o.mouse_gene_id
            WHERE o.human_gene_id = hg.id AND m.symbol IS NOT NULL), []::VARCHAR[]) AS mouse_symbols
FROM human_gene hg
