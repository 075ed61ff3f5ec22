-- reclassify_returns
WITH
-- include: typed_lines
,
-- include: return_matches
SELECT src_id, TransactionType FROM judged
