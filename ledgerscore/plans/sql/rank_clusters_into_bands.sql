WITH rated AS (
    SELECT cluster_id, coalesce(sum(weight * mean_scaled), 0) AS goodness
    FROM {{cluster_profile}} LEFT JOIN goodness_weights USING (feature) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY goodness, cluster_id)::INT AS goodness_rank,
        (1000 * (goodness_rank - 1) // count(*) OVER ())::INT AS min_score
    FROM rated
), banded AS (SELECT *, lead(min_score - 1, 1, 1000) OVER (ORDER BY goodness_rank) AS max_score FROM ranked)
SELECT banded.*, round_even((banded.min_score + banded.max_score) / 2, 0)::INT AS credit_score,
    saved.cluster_id IS NULL AS band_changed
FROM banded LEFT JOIN {{current_bands}} AS saved USING (cluster_id, min_score, max_score)
