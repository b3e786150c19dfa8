-- Genes, called genes and lethal genes per mouse chromosome.
WITH g AS (
  SELECT mg.mgi_chromosome,
    EXISTS (SELECT 1 FROM combined_adult_viability c WHERE c.mouse_gene_id = mg.id) AS called,
    EXISTS (SELECT 1 FROM combined_adult_viability c WHERE c.mouse_gene_id = mg.id
            AND lower(trim(c.category)) = 'lethal') AS lethal
  FROM mouse_gene mg)
SELECT mgi_chromosome, count(*) AS genes, count(*) FILTER (WHERE called) AS called_genes,
  count(*) FILTER (WHERE lethal) AS lethal_genes,
  CASE WHEN count(*) FILTER (WHERE called) > 0
       THEN (count(*) FILTER (WHERE lethal)) / (count(*) FILTER (WHERE called)) END AS lethal_share
FROM g GROUP BY 1
