-- missing_customer_by_country
WITH
-- include: typed_lines
SELECT Country, count(*) AS TotalRows, count(*) FILTER (WHERE CustomerID IS NULL) AS NullCust
FROM lines GROUP BY Country ORDER BY NullCust DESC
