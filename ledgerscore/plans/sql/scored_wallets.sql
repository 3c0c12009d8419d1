-- Features and scoring steps under the current model, for each wallet of the whole log.
WITH logs AS (SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{clean_transactions}})
FROM {{scores_by_log}}
