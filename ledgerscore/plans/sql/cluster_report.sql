WITH profile AS {{cluster_profile}},
clusters AS (
    SELECT cluster_id, wallets / sum(wallets) OVER () AS share, coalesce(sum(weight * mean_scaled), 0) AS goodness
    FROM profile LEFT JOIN goodness_weights USING (feature) GROUP BY cluster_id, wallets
)
SELECT cluster_id,
    row_number() OVER (PARTITION BY cluster_id ORDER BY abs(mean_scaled) DESC, feature)::INT AS feature_rank,
    feature, mean_scaled, wallets, share, goodness, min_score, max_score,
    coalesce(round_even((min_score + max_score) / 2, 0), 500)::INT AS credit_score
FROM profile JOIN clusters USING (cluster_id) LEFT JOIN {{current_bands}} USING (cluster_id)
QUALIFY feature_rank <= 5
