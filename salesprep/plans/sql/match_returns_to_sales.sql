-- match_returns_to_sales
WITH
-- include: typed_lines
,
-- include: return_matches
SELECT ReturnRow, SaleRow, NewType FROM matches
