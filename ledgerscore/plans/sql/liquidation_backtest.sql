WITH events AS {{clean_transactions}},
logs AS (SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM events WHERE event_time < TIMESTAMP '2024-05-01'),
outcomes AS (
    SELECT credit_score, EXISTS (
        FROM events WHERE events.walletaddress = scores.walletaddress AND action_name = 'liquidationcall'
            AND event_time >= TIMESTAMP '2024-05-01')::INT AS liquidated
    FROM {{scores_by_log}} AS scores
)
SELECT credit_score, count(*) AS wallets, sum(liquidated)::BIGINT AS liquidated_wallets,
    avg(liquidated) AS liquidation_rate, avg(liquidated) / nullif((SELECT avg(liquidated) FROM outcomes), 0) AS lift
FROM outcomes GROUP BY credit_score
