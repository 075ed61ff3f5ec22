-- impute_descriptions
WITH
-- include: typed_lines
,
-- include: report_lines
SELECT t.src_id, t.StockCode,
  upper(trim(coalesce(t.Description, m.TOP_Desc), ' ')) AS Description,
  (t.Description IS NULL AND m.TOP_Desc IS NOT NULL) AS imputed
FROM typed t LEFT JOIN master m ON t.StockCode = m.StockCode
