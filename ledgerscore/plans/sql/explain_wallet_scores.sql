WITH wallets AS (SELECT *, (list_grade_up(distances)[2] - 1)::INT AS runner_up_cluster FROM {{scored_wallets}}),
unusual AS (
    SELECT walletaddress, list(feature ORDER BY abs(scaled_value) DESC, feature)[:3] AS top_features
    FROM {{scaled_values}} GROUP BY walletaddress
)
SELECT walletaddress, wallets.cluster_id, credit_score, list_min(distances) AS distance, runner_up_cluster,
    distances[runner_up_cluster + 1] AS runner_up_distance,
    CASE WHEN runner_up_cluster IS NOT NULL THEN coalesce(round_even((min_score + max_score) / 2, 0), 500)::INT END
        AS runner_up_score,
    top_features
FROM wallets JOIN unusual USING (walletaddress)
LEFT JOIN {{current_bands}} AS bands ON bands.cluster_id = runner_up_cluster
