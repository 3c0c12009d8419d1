WITH contents AS (
    SELECT file_id, count(*) AS records, bool_and(json_type(record) = 'OBJECT') AS only_objects,
        flatten(list(json_keys(record))) AS all_keys
    FROM {{file_records}} GROUP BY file_id
), readable AS (
    SELECT file_id, coalesce(records, 0) AS record_count, coalesce(all_keys, []) AS file_keys,
        list_filter(['walletaddress', 'userWallet', 'from'], lambda k: list_contains(file_keys, k))[1] AS wallet_key,
        list_filter(['action', 'actionData', 'timestamp'], lambda k: NOT list_contains(file_keys, k)) AS missing_fields
    FROM transaction_files LEFT JOIN contents USING (file_id)
    WHERE json_type(CASE WHEN json_valid(json_text) THEN json_text END) = 'ARRAY' AND coalesce(only_objects, true)
)
SELECT file_id,
    CASE WHEN record_count IS NULL THEN 'unreadable' WHEN file_keys = [] THEN 'empty'
        WHEN wallet_key IS NULL THEN 'no_wallet_key' WHEN missing_fields <> [] THEN 'missing_field'
        ELSE 'ok' END AS status,
    wallet_key, record_count, missing_fields
FROM transaction_files LEFT JOIN readable USING (file_id)
