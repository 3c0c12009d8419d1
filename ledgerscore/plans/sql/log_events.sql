-- Log rows with their typed fields.
WITH payloads AS (
    SELECT tx_id, user_wallet AS walletaddress, epoch_ms(timestamp_ms) AS event_time, event_time::DATE AS event_date,
        action_name, action_data AS payload, make_timestamp(epoch_us(ingested_at)) AS ingested_at
    FROM wallet_transactions
)
FROM {{with_payload_fields}}
