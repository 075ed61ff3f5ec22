-- product_master
WITH
-- include: typed_lines
,
-- include: report_lines
SELECT StockCode, TOP_Desc FROM master
