-- parse_and_type_lines
WITH
-- include: typed_lines
SELECT *, TIMESTAMP '2025-06-01 00:00:00' AS LoadDate FROM typed
