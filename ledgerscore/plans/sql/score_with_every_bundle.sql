SELECT model_name, walletaddress, cluster_id, credit_score, score_source FROM {{wallets_under_every_model}}
