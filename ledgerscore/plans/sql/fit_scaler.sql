WITH positions AS (
    SELECT column_name AS feature, (row_number() OVER () - 2)::INT AS feature_position
    FROM (DESCRIBE FROM {{wallet_features}})
)
SELECT feature, feature_position, avg(feature_value) AS mean_value,
    CASE WHEN count(DISTINCT feature_value) = 1 THEN 1 ELSE stddev_pop(feature_value) END AS scale, count(*) AS wallets
FROM {{feature_values}} JOIN positions USING (feature) GROUP BY ALL
