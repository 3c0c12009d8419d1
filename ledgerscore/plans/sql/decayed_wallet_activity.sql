WITH weighted AS (
    SELECT *, pow(0.5, (max(epoch_ms(event_time)) OVER () - epoch_ms(event_time)) / (720 * 3600000e0)) AS weight
    FROM {{normalize_asset_amounts}} WHERE event_time IS NOT NULL
)
SELECT walletaddress,
    coalesce(sum(weight) FILTER (action_name IS NOT NULL), 0) AS decayed_transactions,
    coalesce(sum(weight) FILTER (action_name = 'liquidationcall'), 0) AS decayed_liquidations,
    coalesce(sum(weight * normalized_amount) FILTER (action_name = 'deposit'), 0) AS decayed_deposits,
    coalesce(sum(weight * normalized_amount) FILTER (action_name = 'borrow'), 0) AS decayed_borrows,
    coalesce(sum(weight * normalized_amount) FILTER (action_name = 'repay'), 0) AS decayed_repays,
    coalesce(sum(weight * normalized_amount) FILTER (action_name = 'redeemunderlying'), 0) AS decayed_redeems
FROM weighted WHERE walletaddress IS NOT NULL GROUP BY walletaddress
