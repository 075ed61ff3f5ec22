-- What a cleaning run removes: extremes without an opposite, then repeats among the other valid lines.
extremes AS (
  SELECT * FROM valued e
  WHERE e.q_val < -1000 AND NOT EXISTS (
    SELECT 1 FROM valued o
    WHERE o.CustomerID = e.CustomerID AND o.StockCode = e.StockCode AND o.p_val = e.p_val
      AND o.d_val = e.d_val AND o.q_val = abs(CAST(e.q_val AS BIGINT)))
),
remaining AS (
  SELECT * FROM labelled WHERE src_id NOT IN (SELECT src_id FROM extremes)
),
top_names AS (
  SELECT StockCode, name FROM (
    SELECT StockCode, upper(Description) AS name,
      row_number() OVER (PARTITION BY StockCode ORDER BY count(*) DESC, upper(Description)) AS place
    FROM remaining WHERE Description IS NOT NULL
    GROUP BY StockCode, upper(Description)
  ) WHERE place = 1
),
repeats AS (
  SELECT r.* FROM remaining r
  WHERE EXISTS (
    SELECT 1 FROM remaining o
    WHERE o.src_id < r.src_id AND o.Quantity = r.Quantity AND o.UnitPrice = r.UnitPrice
      AND o.InvoiceDate = r.InvoiceDate AND o.CustomerID = r.CustomerID
      AND o.InvoiceNo IS NOT DISTINCT FROM r.InvoiceNo AND o.StockCode IS NOT DISTINCT FROM r.StockCode)
)
