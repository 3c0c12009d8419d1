SELECT cluster_id, credit_score, count(*) AS wallets, count(*) / sum(count(*)) OVER () AS share
FROM {{score_wallets}} GROUP BY cluster_id, credit_score
