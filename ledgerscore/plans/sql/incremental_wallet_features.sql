SELECT * FROM {{wallet_features}}
JOIN (SELECT walletaddress, date_trunc('month', max(ingested_at))::DATE AS last_batch_month
      FROM {{clean_transactions}} GROUP BY ALL) USING (walletaddress)
