-- median_price_by_product
WITH
-- include: typed_lines
SELECT StockCode, quantile_cont(CAST(UnitPrice AS DOUBLE), 0.5) AS MedianPrice
FROM typed WHERE UnitPrice > 0 GROUP BY StockCode
