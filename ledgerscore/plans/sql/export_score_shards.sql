SELECT walletaddress, left(walletaddress, 4) AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY walletaddress) AS key_position, credit_score
FROM {{score_wallets}}
