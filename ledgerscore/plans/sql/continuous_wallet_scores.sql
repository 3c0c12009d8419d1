WITH per_feature AS (
    SELECT walletaddress, cluster_id, credit_score, band, unnest(feature_names) AS feature, unnest(scaled) AS own,
        unnest(list_transform(pca_means, lambda mean, i:
            mean + list_sum(list_transform(centroids[cluster_id + 1], lambda x, c: x * pca_components[c][i]))
        )) AS typical
    FROM {{scored_wallets}}
), rated AS (
    SELECT walletaddress, cluster_id, credit_score, band, sum(coalesce(weight, 0) * own) AS goodness,
        sum(coalesce(weight, 0) * (own - typical)) AS advantage
    FROM per_feature LEFT JOIN goodness_weights USING (feature) GROUP BY ALL
)
SELECT walletaddress, cluster_id, credit_score, goodness,
    coalesce(band.min_score + (band.max_score - band.min_score) * (1 + tanh(advantage)) / 2, 500) AS continuous_score
FROM rated
