-- Features and scoring steps under the current model, for each wallet within each `log_id` of `logs`.
WITH features AS {{features_by_log}}, models AS (FROM model_bundles WHERE model_name = 'current')
FROM {{models_applied}}
