WITH events AS {{clean_transactions}},
in_force AS (
    SELECT instants.token, event_time, quoted_at, price
    FROM (SELECT DISTINCT token, event_time FROM events WHERE event_time IS NOT NULL) AS instants
    ASOF JOIN {{corrected_quotes}} AS quotes ON instants.token = quotes.token AND event_time >= quoted_at
)
SELECT tx_id, walletaddress, event_time, action_name, token, quoted_at, price,
    CASE WHEN isfinite(amount) THEN amount / pow(10, decimals) * price END AS market_value
FROM events LEFT JOIN in_force USING (token, event_time) LEFT JOIN assets ON token = asset_symbol
