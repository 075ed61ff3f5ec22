-- stream_dedup_redelivered
SELECT DISTINCT * FROM retail_lines
