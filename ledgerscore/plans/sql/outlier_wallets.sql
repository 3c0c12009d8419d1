WITH errors AS (
    SELECT walletaddress, sum((scaled_value - rebuilt_value) ** 2 ORDER BY feature) AS residual_error,
        first(feature ORDER BY abs(scaled_value - rebuilt_value) DESC, feature) AS worst_feature,
        cluster_id, credit_score
    FROM {{scaled_values}} GROUP BY ALL
)
SELECT walletaddress, row_number() OVER (ORDER BY residual_error DESC, walletaddress) AS outlier_rank,
    * EXCLUDE (walletaddress)
FROM errors QUALIFY outlier_rank <= ceil(count(*) OVER () / 100)
