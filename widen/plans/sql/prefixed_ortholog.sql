-- The link table with every column prefixed o_.
SELECT COLUMNS(o.*) AS 'o_\0' FROM ortholog o
