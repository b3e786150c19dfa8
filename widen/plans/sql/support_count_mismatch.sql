-- Links whose support_count differs from the number of distinct listed sources.
WITH l AS (
  SELECT id, support, support_count,
    COALESCE((SELECT count(DISTINCT lower(trim(s))) FROM unnest(string_split(o.support, ',')) AS t(s)
              WHERE trim(s) <> ''), 0) AS listed_sources
  FROM ortholog o)
SELECT id AS o_id, support_count, listed_sources FROM l
WHERE (support IS NULL AND support_count IS NOT NULL)
   OR (support IS NOT NULL AND support_count IS DISTINCT FROM listed_sources)
