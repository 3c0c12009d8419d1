WITH positions AS (
    SELECT walletaddress, token, bool_or(action_name = 'borrow') AS has_borrowed,
        greatest(sum(normalized_amount * CASE action_name WHEN 'deposit' THEN 1 WHEN 'redeemunderlying' THEN -1 END), 0)
            AS supply,
        greatest(sum(normalized_amount * CASE action_name WHEN 'borrow' THEN 1 WHEN 'repay' THEN -1 END), 0) AS debt
    FROM {{normalize_asset_amounts}}
    WHERE status = 'ok' AND action_name IN ('deposit', 'redeemunderlying', 'borrow', 'repay') GROUP BY ALL
)
SELECT credit_score, token, count(*) AS wallets, count(*) FILTER (has_borrowed) AS borrowers,
    sum(supply) AS total_supply, sum(debt) AS total_debt, max(debt) AS largest_debt
FROM positions JOIN {{score_wallets}} USING (walletaddress) GROUP BY ALL
