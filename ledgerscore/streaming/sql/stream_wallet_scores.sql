SELECT walletaddress, total_transactions, last_transaction_recency_days, cluster_id, credit_score
FROM {{scored_wallets}}
