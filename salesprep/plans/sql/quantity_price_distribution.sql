-- quantity_price_distribution
WITH
-- include: typed_lines
SELECT
  min(abs(CAST(q_val AS BIGINT))) AS MinQty,
  max(abs(CAST(q_val AS BIGINT))) AS MaxQty,
  min(p_val) AS MinPrice,
  max(p_val) AS MaxPrice,
  quantile_cont(CAST(abs(CAST(q_val AS BIGINT)) AS DOUBLE), 0.95) AS P95AbsQty,
  quantile_cont(CAST(abs(CAST(q_val AS BIGINT)) AS DOUBLE), 0.99) AS P99AbsQty,
  quantile_cont(CAST(p_val AS DOUBLE), 0.95) AS P95Price,
  quantile_cont(CAST(p_val AS DOUBLE), 0.99) AS P99Price
FROM valued
