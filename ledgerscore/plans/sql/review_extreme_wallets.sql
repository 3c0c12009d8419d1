WITH scores AS {{score_wallets}},
extremes AS (
    SELECT 'high' AS side, row_number() OVER (ORDER BY credit_score DESC, walletaddress)::INT AS wallet_rank, *
    FROM scores
    UNION ALL SELECT 'low', row_number() OVER (ORDER BY credit_score, walletaddress)::INT, * FROM scores
)
SELECT side, wallet_rank,
    row_number() OVER (PARTITION BY side, wallet_rank ORDER BY event_time NULLS LAST, tx_id, ingested_at)::INT
        AS tx_rank,
    walletaddress, cluster_id, credit_score, tx_id, event_time, action_name, amount, token
FROM extremes JOIN {{clean_transactions}} USING (walletaddress) WHERE wallet_rank <= 10 QUALIFY tx_rank <= 5
