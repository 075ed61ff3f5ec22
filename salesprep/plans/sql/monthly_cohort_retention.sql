-- monthly_cohort_retention
WITH
-- include: typed_lines
, act AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM based WHERE TransactionType = 'SALE' AND CustomerID IS NOT NULL
), first AS (SELECT CustomerID, min(month) AS cohort FROM act GROUP BY CustomerID),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort)
SELECT f.cohort, CAST(date_diff('month', f.cohort, a.month) AS INTEGER) AS months_since,
  count(*) AS active, s.cohort_size, count(*) / s.cohort_size AS retention
FROM act a JOIN first f USING (CustomerID) JOIN sizes s ON s.cohort = f.cohort
GROUP BY f.cohort, a.month, s.cohort_size
