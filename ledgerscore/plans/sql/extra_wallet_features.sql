SELECT walletaddress,
    total_deposit_amount / (total_borrow_amount + 1e-9) AS deposit_to_borrow_ratio,
    total_deposit_amount + total_repay_amount - total_borrow_amount - total_redeem_amount AS net_value_change,
    CASE WHEN isfinite(mean_amount) THEN mean_amount ELSE 0 END AS avg_transaction_value,
    (count_liquidationcall > 0)::INT AS liquidation_flag
FROM {{wallet_features}}
JOIN (SELECT walletaddress, avg(amount) AS mean_amount FROM {{clean_transactions}} GROUP BY ALL) USING (walletaddress)
