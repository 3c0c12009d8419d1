WITH files AS (
    SELECT file_id, list_distinct(flatten(list(json_keys(record)))) AS file_keys,
        list_filter(['walletaddress', 'userWallet', 'from'], lambda k: list_contains(file_keys, k))[1] AS file_key
    FROM {{line_records}} WHERE record IS NOT NULL GROUP BY file_id
), judged AS (
    SELECT *, CASE WHEN record IS NULL THEN 'unreadable' WHEN file_keys = [] THEN 'empty'
        WHEN file_key IS NULL THEN 'no_wallet_key'
        WHEN NOT list_has_all(file_keys, ['action', 'actionData', 'timestamp']) THEN 'missing_field'
        ELSE 'ok' END AS status
    FROM {{line_records}} LEFT JOIN files USING (file_id)
), payloads AS (
    SELECT file_id, status, file_key, record -> file_key AS wallet, record -> 'action' AS action,
        record -> 'timestamp' AS millis, (record -> 'actionData')::VARCHAR AS payload
    FROM judged WHERE status = 'ok'
)
SELECT file_id, status, file_key AS wallet_key, walletaddress, event_time, action_name, amount, token,
    NULL::VARCHAR AS rejected_text
FROM {{with_record_fields}}
UNION ALL
SELECT file_id, status, CASE WHEN record IS NOT NULL THEN file_key END, NULL, NULL, NULL, NULL, NULL, line_text
FROM judged WHERE status <> 'ok'
