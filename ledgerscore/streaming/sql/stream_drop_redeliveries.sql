SELECT DISTINCT tx_id, user_wallet, timestamp_ms, action_name, action_data FROM wallet_transactions
