WITH terms AS (
    SELECT human_gene_id AS gene, 'dosage' AS kind, haploinsufficiency AS term FROM human_annotation WHERE source = 'clingen'
    UNION ALL SELECT human_gene_id, 'target', tdl FROM human_annotation WHERE source = 'idg'
    UNION ALL SELECT o.human_gene_id, 'category', v.category
              FROM ortholog o JOIN combined_adult_viability v ON v.mouse_gene_id = o.mouse_gene_id
    UNION ALL SELECT o.human_gene_id, 'bin', f.bin FROM ortholog o JOIN fusil f ON f.ortholog_id = o.id
), sets AS (
    SELECT gene, kind, list_sort(list(DISTINCT lower(trim(term)))) AS found
    FROM terms WHERE trim(term) <> '' GROUP BY ALL
)
SELECT g.id AS hg_id, g.hgnc_acc_id AS accession, g.symbol,
       (SELECT min(mean_gene_effect) FROM human_annotation a
        WHERE a.human_gene_id = g.id AND a.source = 'achilles_gene_effect' AND NOT isnan(mean_gene_effect)) AS min_gene_effect,
       (SELECT max(pli) FROM gnomad_plof p WHERE p.human_gene_id = g.id AND NOT isnan(pli)) AS max_pli,
       (SELECT min(oe_lof_upper) FROM gnomad_plof p WHERE p.human_gene_id = g.id AND NOT isnan(oe_lof_upper)) AS min_oe_lof_upper,
       coalesce(d.found, []) AS haploinsufficiency, coalesce(t.found, []) AS target_levels,
       coalesce(c.found, []) AS mouse_categories, coalesce(b.found, []) AS bins
FROM human_gene g
LEFT JOIN sets d ON d.gene = g.id AND d.kind = 'dosage'
LEFT JOIN sets t ON t.gene = g.id AND t.kind = 'target'
LEFT JOIN sets c ON c.gene = g.id AND c.kind = 'category'
LEFT JOIN sets b ON b.gene = g.id AND b.kind = 'bin'
