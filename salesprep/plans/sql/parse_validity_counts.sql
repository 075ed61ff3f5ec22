-- parse_validity_counts
WITH
-- include: typed_lines
SELECT count(*) AS TotalData,
  count(*) FILTER (WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL) AS ValidData,
  count(*) FILTER (WHERE NOT (q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL)) AS InvalidData
FROM valued
