WITH payloads AS (
    SELECT from_address AS walletaddress, epoch_ms(timestamp_ms) AS event_time, action_name, action_data AS payload
    FROM wallet_transactions
), logs AS (SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{with_payload_fields}})
SELECT walletaddress, wallet.total_transactions AS wallet_transactions, wallet.credit_score AS wallet_score,
    sender.total_transactions AS sender_transactions, sender.credit_score AS sender_score
FROM {{scored_wallets}} AS wallet FULL JOIN {{scores_by_log}} AS sender USING (walletaddress)
