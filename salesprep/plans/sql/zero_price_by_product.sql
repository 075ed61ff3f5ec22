-- zero_price_by_product
WITH
-- include: typed_lines
SELECT StockCode, count(*) AS ZeroCount, count(*) FILTER (WHERE Quantity > 0) AS ZeroSalesCount
FROM typed WHERE UnitPrice = 0 GROUP BY StockCode ORDER BY ZeroSalesCount DESC
