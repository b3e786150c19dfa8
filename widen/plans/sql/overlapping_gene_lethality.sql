-- Mouse genes sharing chromosome positions, by comparing all genes of a chromosome
WITH g AS (
  SELECT m.id, m.symbol, m.mgi_chromosome AS chrom, m.mgi_start AS a, m.mgi_stop AS z,
         (SELECT bool_or(lower(trim(v.category)) = 'lethal') FROM combined_adult_viability v
          WHERE v.mouse_gene_id = m.id AND v.category IS NOT NULL) AS lethal
  FROM mouse_gene m WHERE m.mgi_start <= m.mgi_stop AND m.mgi_chromosome IS NOT NULL
), near AS (
  SELECT x.id, x.symbol, x.lethal, y.id AS other, y.lethal AS other_lethal, least(x.z, y.z) - greatest(x.a, y.a) + 1 AS shared
  FROM g x JOIN g y ON x.chrom = y.chrom AND x.id <> y.id AND x.a <= y.z AND y.a <= x.z
)
SELECT id AS mouse_gene_id, any_value(symbol) AS symbol, any_value(lethal) AS lethal, count(*) AS overlapping_genes,
       count(*) FILTER (other_lethal) AS lethal_neighbours,
       first(other ORDER BY shared DESC, other) FILTER (other_lethal) AS main_neighbour_id,
       max(shared) FILTER (other_lethal) AS shared_positions
FROM near GROUP BY id
