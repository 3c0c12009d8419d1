SELECT tx_id, user_wallet, timestamp_ms, action_name, action_data,
    make_timestamp(epoch_us(log.ingested_at)) AS ingested_at,
    make_timestamp(min(epoch_us(log.ingested_at)) OVER (PARTITION BY tx_id)) AS first_ingested_at
FROM wallet_transactions AS log
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY log.ingested_at DESC) = 1
