-- basket_product_pairs
WITH
-- include: typed_lines
, baskets AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM based
  WHERE TransactionType = 'SALE' AND InvoiceNo IS NOT NULL AND StockCode IS NOT NULL
), n AS (SELECT count(DISTINCT InvoiceNo) AS N FROM baskets),
support AS (SELECT StockCode, count(*) AS b FROM baskets GROUP BY StockCode),
pairs AS (
  SELECT a.StockCode AS product_a, b.StockCode AS product_b, count(*) AS together
  FROM baskets a JOIN baskets b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT product_a, product_b, together, sa.b AS baskets_a, sb.b AS baskets_b,
  together / n.N AS support, together * n.N / (sa.b * sb.b) AS lift
FROM pairs JOIN support sa ON sa.StockCode = product_a JOIN support sb ON sb.StockCode = product_b CROSS JOIN n
