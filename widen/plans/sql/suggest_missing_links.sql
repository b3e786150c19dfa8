-- Candidates for genes without links, by comparing all genes that share a term
WITH held AS (
  SELECT 'mouse' AS species, id, unnest([symbol, name]) AS term FROM mouse_gene
  UNION ALL SELECT 'human', id, unnest([symbol, name]) FROM human_gene
  UNION ALL SELECT 'mouse', r.mouse_gene_id, s.synonym FROM mouse_gene_synonym_relation r
    JOIN mouse_gene_synonym s ON s.id = r.mouse_gene_synonym_id WHERE r.mouse_gene_id IN (SELECT id FROM mouse_gene)
  UNION ALL SELECT 'human', r.human_gene_id, s.synonym FROM human_gene_synonym_relation r
    JOIN human_gene_synonym s ON s.id = r.human_gene_synonym_id WHERE r.human_gene_id IN (SELECT id FROM human_gene)
), terms AS (SELECT DISTINCT species, id, lower(trim(term)) AS term FROM held WHERE trim(term) <> ''),
sizes AS (SELECT species, id, count(*) AS n FROM terms GROUP BY ALL),
found AS (
  SELECT a.species, a.id, b.id AS other, list(a.term ORDER BY a.term) AS shared FROM terms a JOIN terms b
  ON a.term = b.term AND a.species <> b.species
  WHERE NOT EXISTS (SELECT 1 FROM ortholog o WHERE CASE a.species WHEN 'mouse' THEN o.mouse_gene_id ELSE o.human_gene_id END = a.id)
  GROUP BY ALL
), scored AS (
  SELECT f.species, f.id, f.other, f.shared, len(f.shared) / (x.n + y.n - len(f.shared)) AS similarity
  FROM found f JOIN sizes x ON x.species = f.species AND x.id = f.id JOIN sizes y ON y.species <> f.species AND y.id = f.other
)
SELECT species, id AS gene_id, row_number() OVER (PARTITION BY species, id ORDER BY similarity DESC, other) AS rank,
       other AS candidate_id, shared AS shared_terms, similarity
FROM scored QUALIFY rank <= 5
