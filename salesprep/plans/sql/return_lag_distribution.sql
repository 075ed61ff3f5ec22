-- return_lag_distribution
WITH
-- include: typed_lines
,
-- include: return_matches
SELECT lag_days, NewType, count(*) AS returns FROM matches GROUP BY lag_days, NewType
