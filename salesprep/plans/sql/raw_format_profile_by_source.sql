-- raw_format_profile_by_source
WITH
-- include: typed_lines
, forms AS (
  SELECT v.src_id, b.source,
    CASE WHEN v.Quantity IS NULL THEN 'null' WHEN q_txt = '' THEN 'empty'
         WHEN q_val IS NULL THEN 'invalid' ELSE 'integer' END AS fq,
    CASE WHEN v.InvoiceDate IS NULL THEN 'null' WHEN d_txt = '' THEN 'empty'
         WHEN d_val IS NULL THEN 'invalid'
         WHEN regexp_full_match(d_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'iso'
         ELSE 'mdy' END AS fd,
    CASE WHEN v.UnitPrice IS NULL THEN 'null' WHEN trim(v.UnitPrice, ' ') = '' THEN 'empty'
         WHEN p_val IS NULL THEN 'invalid'
         WHEN contains(trim(v.UnitPrice, ' '), ',') THEN 'comma' ELSE 'plain' END AS fp
  FROM valued v LEFT JOIN landing_batches b ON v.batch_id = b.batch_id
)
SELECT source, column_name, form, count(*) AS lines FROM (
  SELECT source, 'Quantity' AS column_name, fq AS form FROM forms
  UNION ALL SELECT source, 'InvoiceDate', fd FROM forms
  UNION ALL SELECT source, 'UnitPrice', fp FROM forms
) GROUP BY source, column_name, form
