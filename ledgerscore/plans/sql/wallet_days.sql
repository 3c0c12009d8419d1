-- Deposits and net change in the common unit, per wallet and day with an event.
SELECT walletaddress, event_time::DATE AS event_date,
    coalesce(sum(normalized_amount) FILTER (action_name = 'deposit'), 0) AS deposit_value,
    coalesce(sum(normalized_amount) FILTER (action_name IN ('deposit', 'repay')), 0)
        - coalesce(sum(normalized_amount) FILTER (action_name IN ('borrow', 'redeemunderlying')), 0) AS net_change
FROM {{normalize_asset_amounts}} WHERE walletaddress IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
