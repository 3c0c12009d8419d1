SELECT walletaddress, cluster_id, credit_score, score_source FROM {{scored_wallets}}
