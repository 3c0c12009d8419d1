-- Features and scoring steps for each wallet under each usable model.
WITH features AS (SELECT 0 AS log_id, * FROM {{wallet_features}}),
models AS (
    FROM model_bundles WHERE model_name IN (SELECT model_name FROM {{check_model_bundles}} WHERE status <> 'unusable')
)
FROM {{models_applied}}
