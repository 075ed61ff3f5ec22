-- customer_return_rate
WITH
-- include: typed_lines
, c AS (
  SELECT CustomerID,
    count(*) FILTER (WHERE TransactionType = 'SALE') AS sale_lines,
    count(*) FILTER (WHERE TransactionType = 'RETURN') AS return_lines,
    CAST(coalesce(sum(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice) FILTER (WHERE TransactionType = 'SALE'), 0) AS DECIMAL(38,4)) AS sale_value,
    CAST(coalesce(sum(abs(CAST(Quantity AS DECIMAL(10,0)) * UnitPrice)) FILTER (WHERE TransactionType = 'RETURN'), 0) AS DECIMAL(38,4)) AS return_value
  FROM labelled WHERE CustomerID <> 'UNKNOWN' GROUP BY CustomerID
)
SELECT *, CASE WHEN sale_value <> 0 THEN CAST(return_value AS DOUBLE) / CAST(sale_value AS DOUBLE) END AS return_share FROM c
