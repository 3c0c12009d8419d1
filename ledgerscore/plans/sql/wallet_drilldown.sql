SELECT user_wallet AS walletaddress,
    row_number() OVER (PARTITION BY user_wallet ORDER BY timestamp_ms NULLS LAST, tx_id, ingested_at)::INT AS tx_rank,
    count(*) OVER (PARTITION BY user_wallet) AS wallet_rows, tx_id, timestamp_ms, action_name, action_data
FROM wallet_transactions WHERE user_wallet IN (SELECT walletaddress FROM review_requests) QUALIFY tx_rank <= 20
