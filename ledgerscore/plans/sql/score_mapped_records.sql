WITH candidates(field, paths) AS (
    VALUES ('wallet', ['walletaddress', 'userWallet', 'from']), ('time', ['timestamp']),
        ('action', ['action', 'actionType']), ('amount', ['actionData.amount', 'value']),
        ('token', ['actionData.assetSymbol', 'asset'])
), choices AS (
    SELECT file_id, field, arg_min(path, place) AS path
    FROM {{line_records}},
        (SELECT field, '$.' || unnest(paths) AS path, generate_subscripts(paths, 1) AS place FROM candidates)
    WHERE json_exists(record, path) GROUP BY file_id, field
), files AS (
    SELECT file_id, map(list(field), list(path)) AS chosen FROM choices GROUP BY file_id HAVING count(*) = 5
), payloads AS (
    SELECT record -> chosen['wallet'] AS wallet, record -> chosen['action'] AS action,
        record -> chosen['time'] AS millis,
        CASE WHEN json_exists(record, chosen['token'])
            THEN json_object('amount', json_extract(record, chosen['amount']),
                'assetSymbol', json_extract(record, chosen['token']))
            ELSE json_object('amount', json_extract(record, chosen['amount'])) END::VARCHAR AS payload
    FROM {{line_records}} JOIN files USING (file_id) WHERE record IS NOT NULL
), logs AS (SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{with_record_fields}})
SELECT walletaddress, total_transactions, active_days, unique_tokens_interacted, total_deposit_amount,
    total_borrow_amount, cluster_id, credit_score
FROM {{scores_by_log}}
