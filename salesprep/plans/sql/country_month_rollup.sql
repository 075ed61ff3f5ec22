-- country_month_rollup
WITH
-- include: typed_lines
, s AS (
  SELECT Country, CAST(year(InvoiceDate) AS INTEGER) AS y, CAST(month(InvoiceDate) AS INTEGER) AS m, CAST(Quantity AS DECIMAL(10,0)) * UnitPrice AS v
  FROM based WHERE TransactionType = 'SALE'
)
SELECT 'country_month' AS level, Country, y AS InvoiceYear, m AS InvoiceMonth, count(*) AS lines, CAST(sum(v) AS DECIMAL(38,4)) AS sale_value
FROM s GROUP BY Country, y, m
UNION ALL
SELECT 'country', Country, NULL, NULL, count(*), CAST(sum(v) AS DECIMAL(38,4)) FROM s GROUP BY Country
UNION ALL
SELECT 'total', NULL, NULL, NULL, count(*), CAST(sum(v) AS DECIMAL(38,4)) FROM s
