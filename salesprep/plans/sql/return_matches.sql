-- Smallest day gap to any sale of the same key first, then the smallest sale at that gap.
sale_days AS (
  SELECT StockCode, UnitPrice, CustomerID, CAST(InvoiceDate AS DATE) AS sale_day, min(src_id) AS first_sale
  FROM labelled WHERE TransactionType = 'SALE'
  GROUP BY StockCode, UnitPrice, CustomerID, CAST(InvoiceDate AS DATE)
),
reach AS (
  SELECT b.src_id AS ReturnRow, d.first_sale, CAST(CAST(b.InvoiceDate AS DATE) - d.sale_day AS INTEGER) AS gap
  FROM labelled b JOIN sale_days d USING (StockCode, UnitPrice, CustomerID)
  WHERE b.TransactionType = 'RETURN'
),
least_gap AS (
  SELECT ReturnRow, min(abs(gap)) AS nearest FROM reach GROUP BY ReturnRow HAVING min(abs(gap)) < 3
),
pairs AS (
  SELECT reach.ReturnRow, min(first_sale) AS SaleRow
  FROM reach JOIN least_gap ON reach.ReturnRow = least_gap.ReturnRow AND abs(gap) = nearest
  GROUP BY reach.ReturnRow
),
matches AS (
  SELECT ReturnRow, SaleRow,
    CAST(CAST(back.InvoiceDate AS DATE) - CAST(sold.InvoiceDate AS DATE) AS INTEGER) AS lag_days,
    CASE WHEN sold.Quantity + CAST(back.Quantity AS BIGINT) >= 0 AND sold.Quantity - CAST(back.Quantity AS BIGINT) >= 0
         THEN 'RETURN' ELSE 'STOCK_ADJUSTMENT' END AS NewType
  FROM pairs JOIN labelled back ON back.src_id = ReturnRow JOIN labelled sold ON sold.src_id = SaleRow
),
judged AS (
  SELECT l.* REPLACE (
      CASE WHEN l.TransactionType = 'SALE' THEN 'SALE' ELSE coalesce(m.NewType, 'STOCK_ADJUSTMENT') END
      AS TransactionType)
  FROM labelled l LEFT JOIN matches m ON l.src_id = m.ReturnRow
)
