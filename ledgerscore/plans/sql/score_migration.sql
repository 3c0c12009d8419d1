WITH history AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_month) AS snapshot FROM {{monthly_score_history}})
SELECT later.snapshot_month, earlier.credit_score AS from_score, later.credit_score AS to_score, count(*) AS wallets,
    count(*) / sum(count(*)) OVER (PARTITION BY later.snapshot_month, from_score) AS share_of_from
FROM history AS later JOIN history AS earlier USING (walletaddress) WHERE later.snapshot = earlier.snapshot + 1
GROUP BY later.snapshot_month, from_score, to_score
