-- description_variants
WITH
-- include: typed_lines
SELECT StockCode, count(DISTINCT Description) AS variants,
  count(DISTINCT upper(Description)) AS folded_variants, count(*) AS lines,
  list_sort(list_distinct(list(Description))) AS descriptions
FROM typed WHERE StockCode IS NOT NULL AND Description IS NOT NULL
GROUP BY StockCode HAVING count(DISTINCT Description) >= 2
