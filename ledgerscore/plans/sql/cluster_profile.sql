SELECT cluster_id, feature, count(*) AS wallets, avg(raw_value) AS mean_value, avg(scaled_value) AS mean_scaled
FROM {{scaled_values}} GROUP BY ALL
