-- Every step of scoring, for each row of `features` under each row of `models`.
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM features),
by_name AS (
    SELECT row_id, map(list(feature), list(feature_value)) AS value_of
    FROM (UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE (row_id, log_id, walletaddress))::DOUBLE FROM numbered)
          ON COLUMNS(* EXCLUDE (row_id)) INTO NAME feature VALUE feature_value)
    GROUP BY row_id
), aligned AS (
    SELECT row_id, models.*, [coalesce(value_of[name], 0) FOR name IN feature_names] AS raw_values FROM by_name, models
), standardized AS (
    SELECT *, list_transform(raw_values, lambda x, i: (x - scaler_means[i]) / scaler_scales[i]) AS scaled FROM aligned
), projected AS (
    SELECT *, [list_sum(list_transform(axis, lambda w, i: w * (scaled[i] - pca_means[i]))) FOR axis IN pca_components]
        AS point
    FROM standardized
), assigned AS (
    SELECT *, [sqrt(list_sum(list_transform(point, lambda x, i: (x - centre[i]) ** 2))) FOR centre IN centroids]
            AS distances,
        CASE WHEN point <> [] THEN list_position(distances, list_min(distances))::INT - 1 END AS cluster_id
    FROM projected
), banded AS (SELECT *, [b FOR b IN score_bands IF b.cluster_id = assigned.cluster_id][1] AS band FROM assigned)
SELECT * EXCLUDE (row_id),
    coalesce(round_even((band.min_score + band.max_score) / 2, 0), 500)::INT AS credit_score,
    CASE WHEN band IS NULL THEN 'neutral' ELSE 'band' END AS score_source
FROM banded JOIN numbered USING (row_id)
