WITH logs AS (
    SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{clean_transactions}}
    QUALIFY event_time > as_of - INTERVAL 720 HOUR
)
SELECT walletaddress, lifetime.credit_score AS lifetime_score, coalesce(row_count, 0) AS recent_rows,
    recent.credit_score AS recent_score, recent_score - lifetime_score AS score_change
FROM {{score_wallets}} AS lifetime LEFT JOIN {{scores_by_log}} AS recent USING (walletaddress)
LEFT JOIN (SELECT walletaddress, count(*) AS row_count FROM logs GROUP BY ALL) USING (walletaddress)
