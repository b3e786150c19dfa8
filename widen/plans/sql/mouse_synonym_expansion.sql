-- Each mouse gene once per bridge row with its synonym.
SELECT mg.id AS mg_id, mg.symbol AS mg_symbol, r.mouse_gene_synonym_id AS mgsr_mouse_gene_synonym_id,
  s.id AS mgs_id, s.synonym AS mgs_synonym
FROM mouse_gene mg
LEFT JOIN mouse_gene_synonym_relation r ON r.mouse_gene_id = mg.id
LEFT JOIN mouse_gene_synonym s ON s.id = r.mouse_gene_synonym_id
