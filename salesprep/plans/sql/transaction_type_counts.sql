-- transaction_type_counts
WITH
-- include: typed_lines
,
-- include: return_matches
SELECT TransactionType, count(*) AS TotalRows FROM judged GROUP BY TransactionType
