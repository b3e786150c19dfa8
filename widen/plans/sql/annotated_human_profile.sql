WITH names AS (
    SELECT r.human_gene_id AS gene, list_sort(list(DISTINCT s.synonym)) AS synonyms
    FROM human_gene_synonym_relation r JOIN human_gene_synonym s ON s.id = r.human_gene_synonym_id
    WHERE s.synonym IS NOT NULL GROUP BY ALL
)
SELECT a.id AS age_id, a.human_gene_id AS age_human_gene_id, a.mean_gene_effect AS age_mean_gene_effect,
       c.id AS clin_id, c.human_gene_id AS clin_human_gene_id, c.haploinsufficiency AS clin_haploinsufficiency, c.triplosensitivity AS clin_triplosensitivity,
       COLUMNS(p.*) AS 'gnp_\0',
       h.id AS hgnc_id, h.human_gene_id AS hgnc_human_gene_id, h.location_sortable AS hgnc_location_sortable, h.locus_group AS hgnc_locus_group,
       COLUMNS(g.*) AS 'hg_\0', coalesce(n.synonyms, []) AS hgs_synonyms,
       i.id AS idg_id, i.human_gene_id AS idg_human_gene_id, i.family AS idg_family, i.tdl AS idg_tdl,
       x.id AS pharos_id, x.human_gene_id AS pharos_human_gene_id, x.note AS pharos_note
FROM human_gene g
LEFT JOIN human_annotation a ON a.human_gene_id = g.id AND a.source = 'achilles_gene_effect'
LEFT JOIN human_annotation c ON c.human_gene_id = g.id AND c.source = 'clingen'
LEFT JOIN human_annotation h ON h.human_gene_id = g.id AND h.source = 'hgnc_gene'
LEFT JOIN human_annotation i ON i.human_gene_id = g.id AND i.source = 'idg'
LEFT JOIN human_annotation x ON x.human_gene_id = g.id AND x.source = 'pharos'
LEFT JOIN gnomad_plof p ON p.human_gene_id = g.id
LEFT JOIN names n ON n.gene = g.id
