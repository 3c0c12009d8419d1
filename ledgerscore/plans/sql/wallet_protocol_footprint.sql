WITH used AS (
    SELECT walletaddress, protocol, count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time
    FROM {{unify_protocol_logs}} WHERE walletaddress IS NOT NULL GROUP BY ALL
)
SELECT walletaddress, protocol, event_count,
    event_count / sum(event_count) OVER (PARTITION BY walletaddress) AS event_share, first_time, last_time,
    row_number() OVER (PARTITION BY walletaddress ORDER BY event_count DESC, protocol) = 1 AS is_busiest,
    row_number() OVER (PARTITION BY walletaddress ORDER BY first_time NULLS LAST, protocol)::INT AS entry_order
FROM used
