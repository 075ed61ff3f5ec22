-- stream_typed_lines
WITH
-- include: typed_lines
, tb AS (
  SELECT src_id, batch_id, landed_at FROM valued WHERE q_val IS NOT NULL AND d_val IS NOT NULL AND p_val IS NOT NULL
)
SELECT t.*, tb.batch_id, tb.landed_at FROM typed t JOIN tb USING (src_id)
