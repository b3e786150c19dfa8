WITH names AS (
    SELECT mgi_gene_acc_id AS acc, list_sort(list(DISTINCT synonym)) AS synonyms
    FROM mouse_gene_synonym WHERE mgi_gene_acc_id IS NOT NULL AND synonym IS NOT NULL GROUP BY ALL
)
SELECT g.ensembl_gene_acc_id AS mg_ensembl_gene_acc_id, g.mgi_chromosome AS mg_mgi_chromosome,
       g.mgi_gene_acc_id AS mg_mgi_gene_acc_id, g.mgi_start AS mg_mgi_start, g.mgi_stop AS mg_mgi_stop,
       g.name AS mg_name, g.subtype AS mg_subtype, g.symbol AS mg_symbol, g.type AS mg_type,
       coalesce(n.synonyms, []) AS mgs_synonyms, v.allele_symbol AS cav_allele_symbol, v.category AS cav_category
FROM mouse_gene g
LEFT JOIN names n ON n.acc = g.mgi_gene_acc_id
LEFT JOIN combined_adult_viability v ON v.mouse_gene_id = g.id
