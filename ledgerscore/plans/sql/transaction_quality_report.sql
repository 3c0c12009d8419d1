WITH deliveries AS (
    SELECT *, event_time < TIMESTAMP '2000-01-01' OR event_time > ingested_at AS is_odd,
        row_number() OVER (PARTITION BY tx_id ORDER BY ingested_at) AS delivery
    FROM {{log_events}}
)
SELECT ingested_at::DATE AS arrival_date, count(*) AS deliveries,
    count(*) FILTER (walletaddress IS NULL) AS no_wallet,
    count(*) FILTER (NOT regexp_full_match(walletaddress, '0x[0-9a-f]{40}')) AS odd_wallet,
    count(*) FILTER (event_time IS NULL) AS no_time,
    count(*) FILTER (is_odd) AS odd_time,
    count(*) FILTER (NOT is_odd AND event_time < ingested_at - INTERVAL 24 HOUR) AS late,
    count(*) FILTER (action_name IS NULL) AS no_action,
    count(*) FILTER (number IS NULL OR number < 0 OR isinf(number)) AS bad_amount,
    count(*) FILTER (coalesce(token, 'UNKNOWN') = 'UNKNOWN') AS no_token,
    count(*) FILTER (delivery > 1) AS redelivered
FROM deliveries GROUP BY arrival_date
