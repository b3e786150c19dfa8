-- Flat human view: genes x constraint rows x bridge rows with their synonyms.
SELECT COLUMNS(g.*) AS 'gnp_\0', COLUMNS(hg.*) AS 'hg_\0', COLUMNS(s.*) AS 'hgs_\0'
FROM human_gene hg
LEFT JOIN gnomad_plof g ON g.human_gene_id = hg.id
LEFT JOIN human_gene_synonym_relation r ON r.human_gene_id = hg.id
LEFT JOIN human_gene_synonym s ON s.id = r.human_gene_synonym_id
