WITH known AS (SELECT list(column_name) FILTER (column_name <> 'walletaddress') AS names
               FROM (DESCRIBE FROM {{wallet_features}}))
SELECT model_name,
    CASE WHEN feature_names = []
            OR list_distinct([len(v) FOR v IN [scaler_means, scaler_scales, pca_means] || pca_components])
                <> [len(feature_names)]
            OR (pca_components <> [] AND [c FOR c IN centroids IF len(c) <> len(pca_components)] <> []) THEN 'unusable'
        WHEN pca_components = [] OR centroids = [] THEN 'neutral' ELSE 'ready' END AS status,
    len(feature_names)::INT AS features, len(pca_components)::INT AS components, len(centroids)::INT AS clusters,
    (len(feature_names) - len(list_intersect(feature_names, names)))::INT AS unknown_features,
    (len(names) - len(list_intersect(feature_names, names)))::INT AS unused_features,
    (clusters - len([b FOR b IN score_bands IF b.cluster_id BETWEEN 0 AND len(centroids) - 1]))::INT
        AS clusters_without_band
FROM model_bundles, known
