SELECT walletaddress, credit_score,
    row_number() OVER (PARTITION BY credit_score ORDER BY sha256('review-1:' || walletaddress))::INT AS sample_rank,
    count(*) OVER (PARTITION BY credit_score) AS group_wallets,
    group_wallets / least(group_wallets, 20) AS sample_weight
FROM {{score_wallets}} QUALIFY sample_rank <= 20
