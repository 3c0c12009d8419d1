SELECT walletaddress, 1 AS from_run, NULL::INT AS until_run, credit_score, NULL::INT AS previous_score
FROM {{score_wallets}}
