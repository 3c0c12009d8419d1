WITH logs AS (SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{clean_transactions}})
SELECT * EXCLUDE (log_id) FROM {{features_by_log}}
