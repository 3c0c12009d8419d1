WITH scores AS {{wallets_under_every_model}}
SELECT earlier.credit_score AS previous_score, later.credit_score AS current_score, count(*) AS wallets,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_score) AS share_of_previous,
    sum(later.total_transactions)::BIGINT AS transactions
FROM scores AS earlier JOIN scores AS later USING (walletaddress)
WHERE earlier.model_name = 'previous' AND later.model_name = 'current' GROUP BY previous_score, current_score
