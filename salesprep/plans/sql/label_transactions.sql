-- label_transactions
WITH
-- include: typed_lines
SELECT src_id, InvoiceNo, Quantity, TransactionType FROM based
