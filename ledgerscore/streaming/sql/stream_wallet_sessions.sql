WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY walletaddress ORDER BY event_time) + INTERVAL 30 MINUTE
        AS after_pause
    FROM {{clean_transactions}} WHERE walletaddress IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY walletaddress ORDER BY event_time) AS pauses FROM marked
)
SELECT walletaddress, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS tx_count,
    count(*) FILTER (action_name = 'redeemunderlying') AS redeems
FROM numbered GROUP BY walletaddress, pauses
