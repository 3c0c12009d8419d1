SELECT tx_id, walletaddress, event_time, event_date, action_name, amount, token, ingested_at FROM {{log_events}}
