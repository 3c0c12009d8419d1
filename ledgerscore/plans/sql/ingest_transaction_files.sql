WITH payloads AS (
    SELECT file_id, record_index, record -> wallet_key AS wallet, record -> 'action' AS action,
        record -> 'timestamp' AS millis, (record -> 'actionData')::VARCHAR AS payload
    FROM {{file_records}} JOIN {{validate_transaction_files}} USING (file_id)
    WHERE status = 'ok'
)
SELECT file_id, record_index, walletaddress, event_time, action_name, amount, token FROM {{with_record_fields}}
