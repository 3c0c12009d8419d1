WITH quotes AS {{corrected_quotes}},
flows AS (
    SELECT token, event_date,
        sum(CASE action_name WHEN 'deposit' THEN amount WHEN 'redeemunderlying' THEN -amount END) AS supply,
        sum(CASE action_name WHEN 'borrow' THEN amount WHEN 'repay' THEN -amount END) AS debt
    FROM {{clean_transactions}} WHERE isfinite(amount) GROUP BY ALL
), calendar AS (
    SELECT token, unnest(generate_series(
        min(quoted_at)::DATE, (SELECT max(quoted_at)::DATE FROM quotes), INTERVAL 1 DAY))::DATE AS value_date
    FROM quotes GROUP BY token
), closes AS (
    SELECT token, value_date, arg_max(price, quoted_at) AS closing_price
    FROM calendar JOIN quotes USING (token) WHERE quoted_at::DATE <= value_date GROUP BY ALL
)
SELECT closes.token, value_date, closing_price,
    coalesce(sum(supply), 0) / pow(10, decimals) * closing_price AS supply_value,
    coalesce(sum(debt), 0) / pow(10, decimals) * closing_price AS debt_value
FROM closes JOIN assets ON closes.token = asset_symbol AND decimals IS NOT NULL
LEFT JOIN flows ON flows.token = closes.token AND event_date <= value_date
GROUP BY closes.token, value_date, closing_price, decimals
