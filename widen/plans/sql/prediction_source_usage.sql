-- Links per prediction source listed in support.
WITH items AS (
  SELECT DISTINCT id, lower(trim(s)) AS source,
    (is_max_human_to_mouse = 'max' AND is_max_mouse_to_human = 'max') AS primary_link
  FROM ortholog, unnest(string_split(support, ',')) AS t(s)
  WHERE lower(trim(s)) <> '')
SELECT source, count(*) AS links, sum(CASE WHEN primary_link THEN 1 ELSE 0 END) AS primary_links
FROM items GROUP BY 1
