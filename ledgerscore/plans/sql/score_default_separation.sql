WITH ranked AS (
    SELECT model_name, defaulted,
        count(*) FILTER (defaulted) OVER up_to_score AS bad_so_far,
        count(*) FILTER (defaulted) OVER (PARTITION BY model_name, credit_score) AS bad_tied,
        count(*) FILTER (NOT defaulted) OVER up_to_score AS good_so_far,
        count(*) FILTER (defaulted) OVER (PARTITION BY model_name) AS defaulted_wallets,
        count(*) FILTER (NOT defaulted) OVER (PARTITION BY model_name) AS good_wallets
    FROM {{score_with_every_bundle}} JOIN wallet_labels USING (walletaddress) WHERE defaulted IS NOT NULL
    WINDOW up_to_score AS (PARTITION BY model_name ORDER BY credit_score)
)
SELECT model_name, good_wallets, defaulted_wallets,
    avg((bad_so_far - bad_tied / 2) / nullif(defaulted_wallets, 0)) FILTER (NOT defaulted) AS auc,
    max(abs(good_so_far / nullif(good_wallets, 0) - bad_so_far / nullif(defaulted_wallets, 0))) AS ks
FROM ranked GROUP BY ALL
