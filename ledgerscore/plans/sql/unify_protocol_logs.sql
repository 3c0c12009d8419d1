WITH texts AS (SELECT *, raw_value AS number_text FROM protocol_events),
both_logs AS (
    SELECT 'main' AS protocol, tx_id AS source_id, walletaddress, event_time, action_name AS source_action,
        action_name, amount, token
    FROM {{clean_transactions}}
    UNION ALL
    SELECT protocol, event_id, from_address, epoch_ms(timestamp_s * 1000), action_type,
        CASE WHEN action_type IS NOT NULL THEN coalesce(action_name, 'other') END,
        coalesce(number, 0), coalesce(asset_symbol, 'UNKNOWN')
    FROM {{with_number}} LEFT JOIN action_mappings USING (protocol, action_type)
)
SELECT * REPLACE (
    nullif(translate(trim(walletaddress, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
        AS walletaddress)
FROM both_logs
