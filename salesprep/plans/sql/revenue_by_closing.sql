-- revenue_by_closing
WITH
events AS (
  SELECT src_id, landed_at AS known_at, -1 AS update_id, 'L' AS op, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM (SELECT DISTINCT * FROM retail_lines)
  UNION ALL
  SELECT src_id, changed_at, update_id, op, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM (SELECT DISTINCT * FROM line_updates)
),
closings AS (
  SELECT DISTINCT date_trunc('month', known_at) + INTERVAL 1 MONTH AS closing FROM events
),
retail_at AS (
  SELECT c.closing, e.*, row_number() OVER (PARTITION BY c.closing, e.src_id ORDER BY e.op = 'L', e.known_at DESC, e.update_id DESC) AS place
  FROM closings c JOIN events e ON e.known_at < c.closing
),
known AS (
  SELECT *, trim(Quantity, ' ') AS q, trim(InvoiceDate, ' ') AS d, replace(trim(UnitPrice, ' '), ',', '') AS p
  FROM retail_at WHERE place = 1 AND op <> 'D'
),
valued AS (
  SELECT closing,
    CASE WHEN q = '' THEN 0 WHEN regexp_full_match(q, '[+-]?[0-9]+') THEN TRY_CAST(q AS INTEGER) END AS q_val,
    CASE WHEN d = '' THEN TIMESTAMP '1900-01-01 00:00:00'
         WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(d, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}') THEN try_strptime(d, '%m/%d/%Y %H:%M') END AS d_val,
    CASE WHEN regexp_full_match(p, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(p AS DECIMAL(18,4)) END AS p_val
  FROM known
),
sums AS (
  SELECT closing, year(d_val) AS y, month(d_val) AS m, count(*) AS lines, sum(CAST(q_val AS DECIMAL(10,0)) * p_val) AS revenue
  FROM valued WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL GROUP BY ALL
),
numbered AS (
  SELECT closing, row_number() OVER (ORDER BY closing) AS n FROM closings
)
SELECT CAST(s.closing AS DATE) AS closing, CAST(s.y AS INTEGER) AS InvoiceYear, CAST(s.m AS INTEGER) AS InvoiceMonth, s.lines, s.revenue,
  s.revenue - b.revenue AS revenue_change
FROM sums s JOIN numbered c ON c.closing = s.closing
LEFT JOIN numbered e ON e.n = c.n - 1
LEFT JOIN sums b ON b.closing = e.closing AND b.y = s.y AND b.m = s.m
