-- Constraint rows whose scores break their bounds or ranges.
WITH t AS (
  SELECT id, 'oe_lof' AS score_name, oe_lof AS v, oe_lof_lower AS lo, oe_lof_upper AS hi FROM gnomad_plof
  UNION ALL SELECT id, 'oe_mis', oe_mis, oe_mis_lower, oe_mis_upper FROM gnomad_plof
  UNION ALL SELECT id, 'oe_syn', oe_syn, oe_syn_lower, oe_syn_upper FROM gnomad_plof)
SELECT id, score_name, 'order' AS violation FROM t
  WHERE v IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL AND (lo > v OR v > hi)
UNION ALL SELECT id, score_name, 'negative' FROM t
  WHERE v IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL AND lo < 0
UNION ALL SELECT id, score_name, 'partial_null' FROM t
  WHERE (v IS NULL OR lo IS NULL OR hi IS NULL) AND NOT (v IS NULL AND lo IS NULL AND hi IS NULL)
UNION ALL SELECT id, 'pli', 'range' FROM gnomad_plof WHERE pli < 0 OR pli > 1
