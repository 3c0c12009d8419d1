WITH positions AS (
    SELECT walletaddress, token,
        sum(CASE action_name WHEN 'deposit' THEN amount WHEN 'redeemunderlying' THEN -amount END)
            FILTER (isfinite(amount)) AS supply,
        sum(CASE action_name WHEN 'borrow' THEN amount WHEN 'repay' THEN -amount END) FILTER (isfinite(amount)) AS debt
    FROM {{clean_transactions}}
    WHERE walletaddress IS NOT NULL AND action_name IN ('deposit', 'redeemunderlying', 'borrow', 'repay') GROUP BY ALL
), unit_prices AS (
    SELECT token, arg_max(price, quoted_at) / pow(10, decimals) AS unit_price
    FROM {{corrected_quotes}} JOIN assets ON token = asset_symbol GROUP BY token, decimals
)
SELECT walletaddress, coalesce(sum(greatest(supply, 0) * unit_price), 0) AS supply_value,
    coalesce(sum(greatest(debt, 0) * unit_price), 0) AS debt_value, count(*) - count(unit_price) AS unpriced_tokens,
    debt_value / nullif(supply_value, 0) AS loan_to_value
FROM positions LEFT JOIN unit_prices USING (token) GROUP BY walletaddress
