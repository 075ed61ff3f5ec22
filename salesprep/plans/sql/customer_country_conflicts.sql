-- customer_country_conflicts
WITH
-- include: typed_lines
, c AS (
  SELECT nullif(trim(CustomerID, ' '), '') AS CustomerID, trim(Country, ' ') AS Country FROM lines
)
SELECT CustomerID, list_sort(list_distinct(list(Country))) AS countries, count(*) AS lines
FROM c WHERE CustomerID IS NOT NULL
GROUP BY CustomerID HAVING count(DISTINCT Country) >= 2
