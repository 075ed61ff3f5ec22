-- Typed lines as the daily reports read them: imputed descriptions, judged
-- types, capped adjustments and imputed zero prices.
master AS (
  SELECT StockCode, TOP_Desc FROM (
    SELECT StockCode, upper(Description) AS TOP_Desc,
      row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, upper(Description)) AS rn
    FROM typed WHERE Description IS NOT NULL
    GROUP BY StockCode, upper(Description)
  ) WHERE rn = 1
),
p99 AS (
  SELECT quantile_cont(CAST(abs(CAST(Quantity AS BIGINT)) AS DOUBLE), 0.99) AS t FROM typed
),
medians AS (
  SELECT StockCode, quantile_cont(CAST(UnitPrice AS DECIMAL(38,10)), 0.5) AS med
  FROM typed WHERE UnitPrice > 0 GROUP BY StockCode
),
report AS (
  SELECT j.src_id, j.InvoiceNo, j.StockCode,
    upper(trim(coalesce(j.Description, m.TOP_Desc), ' ')) AS Description,
    CASE WHEN j.TransactionType = 'STOCK_ADJUSTMENT' AND abs(CAST(j.Quantity AS BIGINT)) > p99.t
         THEN CAST(sign(j.Quantity) * trunc(p99.t) AS INTEGER) ELSE j.Quantity END AS Quantity,
    j.InvoiceDate,
    CASE WHEN j.UnitPrice = 0 AND j.TransactionType = 'SALE' AND j.Quantity > 0 AND md.med IS NOT NULL
         THEN CAST(round(md.med, 4) AS DECIMAL(18,4)) ELSE j.UnitPrice END AS UnitPrice,
    j.CustomerID, j.Country, j.TransactionType
  FROM judged j
  CROSS JOIN p99
  LEFT JOIN master m ON j.StockCode = m.StockCode
  LEFT JOIN medians md ON j.StockCode = md.StockCode
),
report_days AS (
  SELECT r.*, CAST(r.InvoiceDate AS DATE) AS InvoiceDate_Date,
    CAST(r.Quantity AS DECIMAL(10,0)) * r.UnitPrice AS LineAmount
  FROM report r
)
