-- repair_decimal_commas
WITH
-- include: typed_lines
, priced AS (
  SELECT t.src_id, t.StockCode, t.Quantity, t.UnitPrice, l.UnitPrice AS RawUnitPrice, trim(l.UnitPrice, ' ') AS txt
  FROM typed t JOIN lines l ON t.src_id = l.src_id
),
repaired AS (
  SELECT *, CAST(replace(left(txt, length(txt) - strpos(reverse(txt), ',')), ',', '') || '.' || right(txt, strpos(reverse(txt), ',') - 1) AS DECIMAL(18,4)) AS NewUnitPrice
  FROM priced WHERE NOT contains(txt, '.') AND regexp_matches(txt, ',[0-9][0-9]?$')
)
SELECT src_id, StockCode, RawUnitPrice, UnitPrice AS OldUnitPrice, NewUnitPrice,
  CAST(Quantity AS DECIMAL(10,0)) * (UnitPrice - NewUnitPrice) AS Overstated
FROM repaired
