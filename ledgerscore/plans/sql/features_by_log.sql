-- The features of each wallet within each `log_id` of the events in `logs`, with recency up to their `as_of`.
WITH gapped AS (
    SELECT *, epoch_ms(event_time) - lag(epoch_ms(event_time)) OVER in_time_order AS gap_ms,
        CASE WHEN bool_and(isfinite(amount)) OVER same_action THEN amount ELSE 0 END AS usable
    FROM logs WHERE walletaddress IS NOT NULL
    WINDOW in_time_order AS (PARTITION BY log_id, walletaddress ORDER BY event_time),
        same_action AS (PARTITION BY log_id, walletaddress, action_name)
)
SELECT log_id, walletaddress,
    count(action_name) AS total_transactions,
    count(DISTINCT event_time::DATE) AS active_days,
    coalesce(max(event_time)::DATE - min(event_time)::DATE + 1, 1) AS duration_days,
    count(DISTINCT token) AS unique_tokens_interacted,
    total_transactions / duration_days AS transactions_per_day,
    coalesce(avg(gap_ms) / 3600000, 0) AS avg_time_between_tx_hours,
    greatest((epoch_us(max(as_of)) - epoch_us(max(event_time))) // 86400000000, 0) AS last_transaction_recency_days,
    coalesce(sum(usable) FILTER (action_name = 'deposit'), 0) AS total_deposit_amount,
    coalesce(sum(usable) FILTER (action_name = 'borrow'), 0) AS total_borrow_amount,
    coalesce(sum(usable) FILTER (action_name = 'repay'), 0) AS total_repay_amount,
    coalesce(sum(usable) FILTER (action_name = 'redeemunderlying'), 0) AS total_redeem_amount,
    coalesce(sum(usable) FILTER (action_name = 'liquidationcall'), 0) AS total_liquidation_call_amount,
    count(*) FILTER (action_name = 'deposit') AS count_deposit,
    count(*) FILTER (action_name = 'borrow') AS count_borrow,
    count(*) FILTER (action_name = 'repay') AS count_repay,
    count(*) FILTER (action_name = 'redeemunderlying') AS count_redeemunderlying,
    count(*) FILTER (action_name = 'liquidationcall') AS count_liquidationcall,
    total_deposit_amount / greatest(count_deposit, 1) AS avg_deposit_amount,
    total_borrow_amount / greatest(count_borrow, 1) AS avg_borrow_amount,
    total_repay_amount / greatest(count_repay, 1) AS avg_repay_amount,
    total_redeem_amount / greatest(count_redeemunderlying, 1) AS avg_redeem_amount,
    total_borrow_amount / (total_deposit_amount + 1e-9) AS borrow_to_deposit_ratio,
    total_repay_amount / (total_borrow_amount + 1e-9) AS repay_to_borrow_ratio,
    total_redeem_amount / (total_deposit_amount + 1e-9) AS redeem_to_deposit_ratio,
    total_borrow_amount - total_repay_amount AS net_borrow_repay,
    coalesce(stddev_samp(usable) FILTER (action_name = 'deposit'), 0) AS std_deposit_amount,
    coalesce(stddev_samp(usable) FILTER (action_name = 'borrow'), 0) AS std_borrow_amount,
    coalesce(stddev_samp(usable) FILTER (action_name = 'repay'), 0) AS std_repay_amount
FROM gapped GROUP BY log_id, walletaddress
