WITH logs AS (SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{ingest_transaction_files}})
SELECT walletaddress, credit_score FROM {{scores_by_log}}
