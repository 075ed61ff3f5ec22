-- match_returns_known_only: a match never crosses customers, so leaving out unknown returns is enough
WITH
-- include: typed_lines
,
-- include: return_matches
SELECT ReturnRow, SaleRow, NewType FROM matches
WHERE ReturnRow IN (SELECT src_id FROM labelled WHERE CustomerID <> 'UNKNOWN')
