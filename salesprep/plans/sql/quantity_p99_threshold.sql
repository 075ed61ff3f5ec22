-- quantity_p99_threshold
WITH
-- include: typed_lines
,
-- include: report_lines
SELECT t AS P99AbsQty FROM p99
