-- product_return_rate
WITH
-- include: typed_lines
, p AS (
  SELECT StockCode,
    CAST(sum(CASE WHEN TransactionType = 'SALE' THEN Quantity ELSE 0 END) AS BIGINT) AS sold_qty,
    CAST(sum(CASE WHEN TransactionType = 'RETURN' THEN abs(CAST(Quantity AS BIGINT)) ELSE 0 END) AS BIGINT) AS returned_qty
  FROM labelled WHERE StockCode IS NOT NULL GROUP BY StockCode
)
SELECT *, CASE WHEN sold_qty <> 0 THEN returned_qty / sold_qty END AS return_rate FROM p
