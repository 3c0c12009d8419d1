SELECT feature, avg(scaled_value) AS mean_shift, stddev_pop(scaled_value) AS spread_ratio,
    min(scaled_value) AS min_scaled, max(scaled_value) AS max_scaled, avg((abs(scaled_value) > 3)::INT) AS outlier_share
FROM {{scaled_values}} GROUP BY feature
