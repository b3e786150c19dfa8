-- Term index: normalised symbols, accessions and bridged synonyms with their genes and match kinds.
WITH t AS (
  SELECT 'mouse' AS species, id AS gene_id, symbol AS raw, 'symbol' AS kind FROM mouse_gene
  UNION ALL SELECT 'mouse', id, mgi_gene_acc_id, 'accession' FROM mouse_gene
  UNION ALL SELECT 'mouse', r.mouse_gene_id, s.synonym, 'synonym'
    FROM mouse_gene_synonym_relation r JOIN mouse_gene_synonym s ON s.id = r.mouse_gene_synonym_id
    WHERE r.mouse_gene_id IN (SELECT id FROM mouse_gene)
  UNION ALL SELECT 'human', id, symbol, 'symbol' FROM human_gene
  UNION ALL SELECT 'human', id, hgnc_acc_id, 'accession' FROM human_gene
  UNION ALL SELECT 'human', r.human_gene_id, s.synonym, 'synonym'
    FROM human_gene_synonym_relation r JOIN human_gene_synonym s ON s.id = r.human_gene_synonym_id
    WHERE r.human_gene_id IN (SELECT id FROM human_gene)),
n AS (SELECT species, gene_id, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS term, kind FROM t)
SELECT species, term, list_sort(list_distinct(list(gene_id))) AS gene_ids, list_sort(list_distinct(list(kind))) AS match_kinds
FROM n WHERE term IS NOT NULL AND term <> '' GROUP BY species, term
