SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY round(list_min(distances), 6), walletaddress)::INT
        AS exemplar_rank,
    walletaddress, list_min(distances) AS distance, credit_score, total_transactions, active_days, total_deposit_amount,
    net_borrow_repay
FROM {{scored_wallets}} QUALIFY exemplar_rank <= 5
