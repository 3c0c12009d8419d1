WITH levels AS (
    SELECT credit_score, count(*) AS wallets, avg(analyst_rating) AS mean_analyst_rating, count(defaulted) AS n,
        count(*) FILTER (defaulted) AS defaults, avg(defaulted::INT) AS p, 1.96e0 AS z
    FROM {{score_wallets}} LEFT JOIN wallet_labels USING (walletaddress) GROUP BY credit_score
)
SELECT credit_score, wallets, mean_analyst_rating, n AS decided_wallets, defaults, p AS default_rate,
    (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS default_rate_low,
    (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS default_rate_high
FROM levels
