SELECT walletaddress,
    coalesce(sum(market_value) FILTER (action_name = 'deposit'), 0) AS deposit_value,
    coalesce(sum(market_value) FILTER (action_name = 'borrow'), 0) AS borrow_value,
    coalesce(sum(market_value) FILTER (action_name = 'repay'), 0) AS repay_value,
    coalesce(sum(market_value) FILTER (action_name = 'redeemunderlying'), 0) AS redeem_value,
    coalesce(sum(market_value) FILTER (action_name = 'liquidationcall'), 0) AS liquidation_value,
    count(*) - count(market_value) AS unpriced_rows,
    coalesce(sum(market_value / price * latest_price
        * CASE action_name WHEN 'borrow' THEN 1 WHEN 'repay' THEN -1 END), 0) AS net_debt_now
FROM {{value_at_historical_prices}}
LEFT JOIN (SELECT token, arg_max(price, quoted_at) AS latest_price FROM {{corrected_quotes}} GROUP BY ALL) USING (token)
WHERE walletaddress IS NOT NULL GROUP BY walletaddress
