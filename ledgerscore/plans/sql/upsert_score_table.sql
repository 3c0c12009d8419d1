WITH logs AS (
    SELECT 0 AS log_id, *, max(event_time) OVER () AS as_of FROM {{clean_transactions}}
    WHERE ingested_at < TIMESTAMP '2024-06-01'
)
SELECT walletaddress, later.credit_score, earlier.credit_score AS previous_score,
    CASE WHEN previous_score IS NULL THEN 'inserted' WHEN previous_score <> later.credit_score THEN 'updated'
        ELSE 'unchanged' END AS change_kind,
    CASE WHEN change_kind = 'unchanged' THEN 1 ELSE 2 END AS changed_in_run
FROM {{score_wallets}} AS later LEFT JOIN {{scores_by_log}} AS earlier USING (walletaddress)
