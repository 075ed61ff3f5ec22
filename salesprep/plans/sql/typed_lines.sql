-- Lines once per src_id, their parsed values, and the valid lines typed.
lines AS (
  SELECT DISTINCT * FROM retail_lines
),
parsed AS (
  SELECT l.*,
    trim(l.Quantity, ' ') AS q_txt,
    trim(l.InvoiceDate, ' ') AS d_txt,
    replace(trim(l.UnitPrice, ' '), ',', '') AS p_txt
  FROM lines l
),
valued AS (
  SELECT p.*,
    CASE WHEN q_txt = '' THEN 0
         WHEN regexp_full_match(q_txt, '[+-]?[0-9]+') THEN TRY_CAST(q_txt AS INTEGER) END AS q_val,
    CASE WHEN d_txt = '' THEN TIMESTAMP '1900-01-01 00:00:00'
         WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(d_txt, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(d_txt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           THEN try_strptime(d_txt, '%m/%d/%Y %H:%M') END AS d_val,
    CASE WHEN regexp_full_match(p_txt, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN TRY_CAST(p_txt AS DECIMAL(18,4)) END AS p_val
  FROM parsed p
),
typed AS (
  SELECT src_id,
    trim(InvoiceNo, ' ') AS InvoiceNo,
    trim(StockCode, ' ') AS StockCode,
    nullif(trim(Description, ' '), '') AS Description,
    q_val AS Quantity,
    d_val AS InvoiceDate,
    p_val AS UnitPrice,
    nullif(trim(CustomerID, ' '), '') AS CustomerID,
    trim(Country, ' ') AS Country
  FROM valued
  WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL
),
labelled AS (
  SELECT src_id, InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
    coalesce(CustomerID, 'UNKNOWN') AS CustomerID, Country,
    CASE WHEN upper(left(InvoiceNo, 1)) = 'C' OR Quantity < 0 THEN 'RETURN' ELSE 'SALE' END AS TransactionType
  FROM typed
),
based AS (
  SELECT t.*,
    CASE WHEN upper(left(InvoiceNo, 1)) = 'C' OR Quantity < 0 THEN 'RETURN' ELSE 'SALE' END AS TransactionType
  FROM typed t
)
