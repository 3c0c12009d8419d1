-- One row per wallet and input of the current model.
SELECT walletaddress, cluster_id, credit_score, unnest(feature_names) AS feature, unnest(raw_values) AS raw_value,
    unnest(scaled) AS scaled_value,
    unnest(list_transform(pca_means, lambda mean, i:
        mean + list_sum(list_transform(point, lambda x, c: x * pca_components[c][i]))
    )) AS rebuilt_value
FROM {{scored_wallets}}
