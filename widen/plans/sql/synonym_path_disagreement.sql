-- Genes whose bridged synonym set differs from their accession-matched set.
WITH s AS (
  SELECT 'mouse' AS species, mg.id AS gene_id,
    COALESCE((SELECT list_sort(list_distinct(list(x.synonym)))
              FROM mouse_gene_synonym_relation r JOIN mouse_gene_synonym x ON x.id = r.mouse_gene_synonym_id
              WHERE r.mouse_gene_id = mg.id AND x.synonym IS NOT NULL), []::VARCHAR[]) AS bridge_synonyms,
    COALESCE((SELECT list_sort(list_distinct(list(x.synonym))) FROM mouse_gene_synonym x
              WHERE x.mgi_gene_acc_id = mg.mgi_gene_acc_id AND x.synonym IS NOT NULL), []::VARCHAR[]) AS accession_synonyms
  FROM mouse_gene mg
  UNION ALL
  SELECT 'human', hg.id,
    COALESCE((SELECT list_sort(list_distinct(list(x.synonym)))
              FROM human_gene_synonym_relation r JOIN human_gene_synonym x ON x.id = r.human_gene_synonym_id
              WHERE r.human_gene_id = hg.id AND x.synonym IS NOT NULL), []::VARCHAR[]),
    COALESCE((SELECT list_sort(list_distinct(list(x.synonym))) FROM human_gene_synonym x
              WHERE x.hgnc_acc_id = hg.hgnc_acc_id AND x.synonym IS NOT NULL), []::VARCHAR[])
  FROM human_gene hg)
SELECT species, gene_id, bridge_synonyms, accession_synonyms,
  list_sort(list_filter(bridge_synonyms, lambda x: NOT list_contains(accession_synonyms, x))) AS only_bridge,
  list_sort(list_filter(accession_synonyms, lambda x: NOT list_contains(bridge_synonyms, x))) AS only_accession
FROM s WHERE bridge_synonyms <> accession_synonyms
