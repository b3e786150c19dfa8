-- Human synonyms attached by exact public accession.
SELECT hg.id AS hg_id, hg.hgnc_acc_id AS hg_hgnc_acc_id,
  COALESCE((SELECT list_sort(list_distinct(list(s.synonym))) FROM human_gene_synonym s
            WHERE s.hgnc_acc_id = hg.hgnc_acc_id AND s.synonym IS NOT NULL), []::VARCHAR[]) AS hgs_synonyms
FROM human_gene hg
