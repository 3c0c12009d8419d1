WITH events AS (SELECT *, date_trunc('month', event_time)::DATE AS event_month FROM {{clean_transactions}}),
logs AS (
    FROM (SELECT event_month AS log_id, max(event_time) AS as_of FROM events GROUP BY ALL)
    JOIN events ON event_month <= log_id
)
SELECT log_id AS snapshot_month, walletaddress, total_transactions, last_transaction_recency_days, cluster_id,
    credit_score
FROM {{scores_by_log}}
