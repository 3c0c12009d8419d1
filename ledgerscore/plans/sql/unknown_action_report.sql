WITH events AS (SELECT *, count(*) OVER (PARTITION BY protocol) AS protocol_rows FROM {{unify_protocol_logs}}),
known AS (SELECT unnest(['deposit', 'borrow', 'repay', 'redeemunderlying', 'liquidationcall']) AS action),
words AS (
    SELECT protocol, action_type, action_name FROM action_mappings WHERE protocol <> 'main'
    UNION ALL SELECT 'main', action, action FROM known
)
SELECT protocol, source_action, count(*) AS event_count, count(DISTINCT walletaddress) AS wallets,
    count(*) / max(protocol_rows) AS protocol_share, min(event_time) AS first_time, max(event_time) AS last_time,
    (SELECT min(words.action_name) FROM words
     WHERE words.protocol = events.protocol AND lower(trim(action_type, ' ')) = lower(trim(source_action, ' '))
    ) AS suggested_action
FROM events WHERE action_name NOT IN (FROM known)
GROUP BY protocol, source_action
