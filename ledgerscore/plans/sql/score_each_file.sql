WITH logs AS (
    SELECT file_id AS log_id, *, max(event_time) OVER (PARTITION BY file_id) AS as_of FROM {{ingest_transaction_files}}
)
SELECT log_id AS file_id, walletaddress, total_transactions, last_transaction_recency_days, cluster_id, credit_score
FROM {{scores_by_log}}
